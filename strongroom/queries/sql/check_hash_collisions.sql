SELECT relation, hk, hashdiff, count(DISTINCT texts) AS variants, count(*) AS row_count
FROM (
    SELECT 'stage_customer', customer_hk, customer_hashdiff, texts FROM customer_records
    UNION ALL
    SELECT 'stage_orders', order_hk, order_hashdiff, texts FROM order_records
) AS records (relation, hk, hashdiff, texts)
GROUP BY ALL
HAVING variants > 1
