SELECT
    feed, load_datetime::DATE AS load_day, rsrc,
    count(*) AS landed_rows,
    count(*) FILTER (hashdiff IS NULL) AS no_key_rows,
    count(hashdiff) FILTER (hashdiff_before IS NULL) AS first_rows,
    count(*) FILTER (hashdiff <> hashdiff_before) AS changed_rows,
    count(*) FILTER (hashdiff = hashdiff_before) AS unchanged_rows
FROM (
    SELECT 'customer', load_datetime, record_source, customer_hashdiff, hashdiff_before
    FROM customer_records
    UNION ALL
    SELECT 'orders', load_datetime, record_source, order_hashdiff, hashdiff_before FROM order_records
    UNION ALL
    SELECT 'customer', load_datetime, record_source, NULL, NULL
    FROM landed_customers
    WHERE c_custkey IS NULL
    UNION ALL
    SELECT 'orders', ldts, rsrc, NULL, NULL FROM landing_orders WHERE o_orderkey IS NULL
) AS records (feed, load_datetime, rsrc, hashdiff, hashdiff_before)
GROUP BY ALL
