SELECT
    order_hk, order_hashdiff,
    o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment,
    load_datetime, record_source
FROM order_versions
