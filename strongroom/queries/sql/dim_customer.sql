SELECT
    c_custkey AS customer_id, c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment,
    nation_name, region_name, load_datetime AS effective_dts, record_source
FROM customer_versions
WHERE valid_to IS NULL
