-- The customer records that change something, numbered, dated and located.
SELECT
    records.*,
    row_number() OVER history AS version_no,
    lead(load_datetime) OVER history AS valid_to,
    n_name AS nation_name,
    r_name AS region_name
FROM customer_records AS records
LEFT JOIN source_nation ON n_nationkey = c_nationkey
LEFT JOIN source_region ON r_regionkey = n_regionkey
WHERE hashdiff_before IS DISTINCT FROM customer_hashdiff
WINDOW history AS (PARTITION BY c_custkey ORDER BY load_datetime, customer_hashdiff)
