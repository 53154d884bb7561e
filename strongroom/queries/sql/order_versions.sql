-- The order records that change something, each with the time of the next.
SELECT
    *,
    lead(load_datetime) OVER (PARTITION BY o_orderkey ORDER BY load_datetime, order_hashdiff)
        AS valid_to
FROM order_records
WHERE hashdiff_before IS DISTINCT FROM order_hashdiff
