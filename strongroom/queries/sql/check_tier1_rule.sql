SELECT *
FROM (
    SELECT
        'stored' AS basis, order_hk, load_datetime, o_orderpriority, o_totalprice,
        order_priority_bucket
    FROM bv_sat_order
    UNION ALL
    SELECT
        'source', order_hk, load_datetime, source.o_orderpriority, source.o_totalprice,
        order_priority_bucket
    FROM order_versions
    JOIN source_orders AS source USING (o_orderkey)
    WHERE valid_to IS NULL
)
WHERE order_priority_bucket = 'Tier-1'
    AND NOT (o_orderpriority IN ('1-URGENT', '2-HIGH') AND o_totalprice >= 200000)
