SELECT DISTINCT ON (customer_hk)
    c_custkey AS customer_id, c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment,
    n_name AS nation_name, r_name AS region_name,
    versions.load_datetime AS effective_dts, versions.record_source,
    min(run_no) OVER customer AS inserted_run,
    nullif(run_no, min(run_no) OVER customer) AS updated_run
FROM sat_customer_incremental AS versions
JOIN hub_customer USING (customer_hk)
LEFT JOIN source_nation ON n_nationkey = c_nationkey
LEFT JOIN source_region ON r_regionkey = n_regionkey
WINDOW customer AS (PARTITION BY customer_hk)
ORDER BY effective_dts DESC, customer_hashdiff DESC
