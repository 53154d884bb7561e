SELECT as_of_date, region_name, nation_name, order_priority_bucket, count(*) AS cnt_orders
FROM fct_customer_order
JOIN daily_customers ON c_custkey = customer_id AND effective_dts <= as_of_date
JOIN order_versions AS tiers
    ON o_orderkey = order_id
    AND as_of_date >= tiers.load_datetime
    AND as_of_date < coalesce(tiers.valid_to, 'infinity')
GROUP BY ALL
