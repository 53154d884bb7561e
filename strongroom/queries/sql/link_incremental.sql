SELECT DISTINCT ON (o_orderkey, o_custkey)
    customer_order_hk, customer_hk, order_hk, load_datetime, record_source, first_run AS run_no
FROM linked_orders
ORDER BY first_run, load_datetime, record_source
