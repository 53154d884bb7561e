SELECT
    c_custkey AS customer_id, version_no, load_datetime AS valid_from, valid_to,
    valid_to IS NULL AS is_current,
    c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment
FROM customer_versions
