SELECT
    o_orderkey AS order_id,
    o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment,
    order_priority_bucket, load_datetime AS effective_dts, record_source
FROM order_versions
WHERE valid_to IS NULL
