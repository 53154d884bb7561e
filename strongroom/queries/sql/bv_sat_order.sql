SELECT
    order_hk, load_datetime,
    o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment,
    order_hashdiff, record_source, order_priority_bucket
FROM order_versions
