SELECT DISTINCT ON (o_custkey, o_orderkey)
    o_custkey AS customer_id, o_orderkey AS order_id, load_datetime AS effective_dts, record_source
FROM linked_orders
WHERE o_custkey IN (SELECT c_custkey FROM landed_customers)
ORDER BY load_datetime, record_source
