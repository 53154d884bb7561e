SELECT
    c_custkey AS customer_id, version_no, attribute, load_datetime AS changed_at,
    lag(new_value) OVER (PARTITION BY c_custkey, attribute ORDER BY version_no) AS old_value,
    new_value
FROM (
    SELECT * REPLACE (c_nationkey::VARCHAR AS c_nationkey, c_acctbal::VARCHAR AS c_acctbal)
    FROM customer_versions
) UNPIVOT INCLUDE NULLS (
    new_value FOR attribute
    IN (c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment)
)
QUALIFY version_no > 1
    AND upper(trim(coalesce(old_value, ''), ' ')) <> upper(trim(coalesce(new_value, ''), ' '))
