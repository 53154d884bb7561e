SELECT
    'link_to_customer' AS test_name, customer_order_hk AS child_hk, customer_hk AS missing_value,
    load_datetime
FROM link_customer_order ANTI JOIN hub_customer USING (customer_hk)
UNION ALL
SELECT 'link_to_order', customer_order_hk, order_hk, load_datetime
FROM link_customer_order ANTI JOIN hub_order USING (order_hk)
UNION ALL
SELECT 'customer_to_nation', customer_hk, c_nationkey::VARCHAR, load_datetime
FROM bv_sat_customer ANTI JOIN source_nation ON n_nationkey = c_nationkey
WHERE c_nationkey IS NOT NULL
