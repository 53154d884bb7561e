SELECT
    customer_hk, customer_hashdiff,
    c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
    load_datetime, record_source
FROM customer_versions
