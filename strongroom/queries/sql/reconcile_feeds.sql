WITH landed AS (
    SELECT * EXCLUDE (effective_dts, record_source) FROM dim_customer
),
sourced AS (
    SELECT
        c_custkey, c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment, n_name, r_name
    FROM source_customer
    LEFT JOIN source_nation ON n_nationkey = c_nationkey
    LEFT JOIN source_region ON r_regionkey = n_regionkey
)
SELECT 'landing' AS side, * FROM (FROM landed EXCEPT FROM sourced)
UNION ALL
SELECT 'source', * FROM (FROM sourced EXCEPT FROM landed)
