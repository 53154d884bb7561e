SELECT DISTINCT ON (o_orderkey) order_hk, o_orderkey, load_datetime, record_source
FROM hashed_orders
WHERE o_orderkey IS NOT NULL
ORDER BY load_datetime, record_source
