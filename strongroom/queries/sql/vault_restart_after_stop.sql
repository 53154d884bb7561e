SELECT relation, hk, NULL::VARCHAR AS hashdiff, load_datetime, record_source
FROM hubs_incremental
WHERE relation = 'hub_order'
UNION ALL
SELECT 'link_customer_order', customer_order_hk, NULL, load_datetime, record_source
FROM link_incremental
UNION ALL
SELECT 'sat_order_details', order_hk, order_hashdiff, load_datetime, record_source
FROM sat_order_incremental
UNION ALL
SELECT 'bv_sat_order', order_hk, order_hashdiff, load_datetime, record_source
FROM bv_sat_order_incremental
