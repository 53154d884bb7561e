WITH tested (relation, column_name, value, parent) AS (
    SELECT 'hub_customer', 'customer_hk', customer_hk, NULL FROM hub_customer
    UNION ALL SELECT 'hub_order', 'order_hk', order_hk, NULL FROM hub_order
    UNION ALL SELECT 'as_of_dates', 'as_of_date', as_of_date::VARCHAR, NULL FROM as_of_dates
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id::VARCHAR, NULL FROM dim_customer
    UNION ALL SELECT 'dim_order', 'order_id', order_id::VARCHAR, NULL FROM dim_order
    UNION ALL
    SELECT
        'link_customer_order',
        unnest(['customer_order_hk', 'customer_hk', 'order_hk']),
        unnest([customer_order_hk, customer_hk, order_hk]),
        unnest([NULL, 'hub_customer', 'hub_order'])
    FROM link_customer_order
    UNION ALL
    SELECT 'sat_customer_details', 'customer_hk', customer_hk, 'hub_customer' FROM sat_customer_details
    UNION ALL
    SELECT 'sat_order_details', 'order_hk', order_hk, 'hub_order' FROM sat_order_details
),
counted AS (
    SELECT tested.*, count(*) AS n, count(hk) > 0 AS has_parent
    FROM tested
    LEFT JOIN vault_rows ON vault_rows.relation = parent AND hk = value
    GROUP BY ALL
),
results (relation, column_name, test_name, failures) AS (
    SELECT relation, column_name, 'not_null', sum(if(value IS NULL, n, 0))::BIGINT
    FROM counted GROUP BY ALL
    UNION ALL
    SELECT relation, column_name, 'unique', count(value) FILTER (n > 1)
    FROM counted WHERE parent IS NULL GROUP BY ALL
    UNION ALL
    SELECT
        relation, column_name, 'relationships', sum(if(has_parent OR value IS NULL, 0, n))::BIGINT
    FROM counted WHERE parent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'pit_customer', 'sat_customer_details_pk', 'relationships', count(sat_customer_details_pk)
    FROM pit_customer ANTI JOIN hub_customer ON hub_customer.customer_hk = sat_customer_details_pk
    UNION ALL
    SELECT 'dim_order', 'order_priority_bucket', 'accepted_values', count(*)
    FROM check_accepted_values WHERE column_name = 'order_priority_bucket'
    UNION ALL
    SELECT 'pit_customer', '*', 'unique_combination', count(*)
    FROM check_unique_combination WHERE relation = 'pit_customer'
    UNION ALL
    SELECT 'bv_sat_order', '*', 'tier1_rule', count(*) FROM check_tier1_rule WHERE basis = 'stored'
    UNION ALL
    SELECT 'satellites', '*', 'duplicate_hashdiff', count(*) FROM check_duplicate_hashdiff
)
SELECT *, failures = 0 AS passed FROM results
