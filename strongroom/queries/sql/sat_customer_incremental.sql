SELECT DISTINCT ON (run_no, hk, hashdiff, load_datetime)
    customer_hk, customer_hashdiff,
    c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
    load_datetime, record_source, run_no
FROM scheduled_versions
JOIN customer_records USING (load_datetime)
WHERE satellite = 'customer' AND hk = customer_hk AND hashdiff = customer_hashdiff
    AND first_run <= run_no
ORDER BY record_source, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment
