WITH compared (relation, side, hk, hashdiff, load_datetime, record_source, payload) AS (
    SELECT relation, 'one_pass', hk, hashdiff, load_datetime, record_source, NULL::JSON
    FROM vault_rows
    WHERE hashdiff IS NULL
    UNION ALL
    SELECT relation, 'scheduled', hk, NULL, load_datetime, record_source, NULL FROM hubs_incremental
    UNION ALL
    SELECT
        'link_customer_order', 'scheduled', customer_order_hk, NULL, load_datetime, record_source, NULL
    FROM link_incremental
    UNION ALL
    SELECT
        'sat_customer_details', if(run_no IS NULL, 'one_pass', 'scheduled'),
        customer_hk, customer_hashdiff, load_datetime, record_source, json_array(*COLUMNS('^c_'))
    FROM (FROM sat_customer_details UNION ALL BY NAME FROM sat_customer_incremental)
    UNION ALL
    SELECT
        'sat_order_details', if(run_no IS NULL, 'one_pass', 'scheduled'),
        order_hk, order_hashdiff, load_datetime, record_source, json_array(*COLUMNS('^o_'))
    FROM (FROM sat_order_details UNION ALL BY NAME FROM sat_order_incremental)
)
SELECT relation, min(side) AS side, hk, hashdiff, load_datetime, record_source
FROM compared
GROUP BY relation, hk, hashdiff, load_datetime, record_source, payload
HAVING min(side) = max(side)
