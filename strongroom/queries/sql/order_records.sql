-- Keyed order records, each with the fingerprint of the record before it.
SELECT *, lag(order_hashdiff) OVER history AS hashdiff_before
FROM hashed_orders
WHERE o_orderkey IS NOT NULL
WINDOW history AS (
    PARTITION BY o_orderkey
    ORDER BY load_datetime, order_hashdiff, record_source,
    o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment
)
