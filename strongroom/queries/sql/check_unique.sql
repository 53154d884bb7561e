SELECT relation, order_hk, count(*) AS n
FROM (
    SELECT 'stage_orders' AS relation, order_hk FROM stage_orders
    UNION ALL
    SELECT 'hub_order', order_hk FROM hub_order
    UNION ALL
    SELECT 'link_customer_order', order_hk FROM link_customer_order
)
WHERE order_hk IS NOT NULL
GROUP BY ALL
HAVING n > 1
