SELECT region_name, nation_name, order_priority_bucket, count(*) AS cnt_orders
FROM fct_customer_order
JOIN dim_customer USING (customer_id)
JOIN dim_order USING (order_id)
GROUP BY ALL
ORDER BY ALL
