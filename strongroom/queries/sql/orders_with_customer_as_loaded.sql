SELECT
    customer_id, order_id, effective_dts, load_datetime AS customer_version_dts,
    c_nationkey, c_mktsegment, c_acctbal
FROM fct_customer_order
LEFT JOIN customer_versions
    ON c_custkey = customer_id
    AND effective_dts >= load_datetime
    AND effective_dts < coalesce(valid_to, 'infinity')
