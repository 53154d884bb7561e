SELECT DISTINCT ON (o_orderkey, o_custkey)
    customer_order_hk, customer_hk, order_hk, load_datetime, record_source
FROM linked_orders
ORDER BY load_datetime, record_source
