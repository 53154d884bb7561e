SELECT o_orderkey, o_custkey, load_datetime, order_hk, customer_hk, customer_order_hk, order_hashdiff
FROM md5_orders
