SELECT
    *,
    date_sub('second', max_loaded_at, TIMESTAMP '2024-03-31 12:00:00') AS age_seconds,
    if(max_loaded_at >= '2024-03-30 12:00:00', 'pass', 'warn') AS status
FROM (
    SELECT 'landing_customer' AS source_name, max(ldts) AS max_loaded_at FROM landing_customer
    UNION ALL
    SELECT 'landing_orders', max(ldts) FROM landing_orders
)
