-- The rows of the five raw vault tables after a single load, in one shape.
SELECT
    'hub_customer' AS relation, customer_hk AS hk, NULL::VARCHAR AS hashdiff,
    load_datetime, record_source
FROM hub_customer
UNION ALL
SELECT 'hub_order', order_hk, NULL, load_datetime, record_source FROM hub_order
UNION ALL
SELECT 'link_customer_order', customer_order_hk, NULL, load_datetime, record_source
FROM link_customer_order
UNION ALL
SELECT 'sat_customer_details', customer_hk, customer_hashdiff, load_datetime, record_source
FROM sat_customer_details
UNION ALL
SELECT 'sat_order_details', order_hk, order_hashdiff, load_datetime, record_source
FROM sat_order_details
