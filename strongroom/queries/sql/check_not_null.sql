SELECT
    'stage_customer' AS relation, 'customer_hk' AS column_name,
    filename, file_row_seq, load_datetime AS ldts
FROM hashed_customers
WHERE customer_hk IS NULL
UNION ALL
SELECT 'stage_orders', column_name, filename, file_row_seq, load_datetime
FROM hashed_orders
UNPIVOT INCLUDE NULLS (hk FOR column_name IN (order_hk, customer_hk, customer_order_hk))
WHERE hk IS NULL
