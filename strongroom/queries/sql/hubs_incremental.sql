SELECT DISTINCT ON (relation, hk) *
FROM (
    SELECT 'hub_customer', customer_hk, c_custkey, load_datetime, record_source, first_run
    FROM hashed_customers
    UNION ALL
    SELECT 'hub_order', order_hk, o_orderkey, load_datetime, record_source, first_run
    FROM hashed_orders
) AS sightings (relation, hk, business_key, load_datetime, record_source, run_no)
WHERE hk IS NOT NULL
ORDER BY run_no, load_datetime, record_source
