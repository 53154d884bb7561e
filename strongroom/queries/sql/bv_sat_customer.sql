SELECT
    customer_hk, load_datetime, c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment,
    c_nationkey, record_source, nation_name, region_name
FROM customer_versions
WHERE valid_to IS NULL
