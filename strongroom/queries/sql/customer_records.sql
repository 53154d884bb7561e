-- Keyed customer records, each with the fingerprint of the record before it.
SELECT *, lag(customer_hashdiff) OVER history AS hashdiff_before
FROM hashed_customers
WHERE c_custkey IS NOT NULL
WINDOW history AS (
    PARTITION BY c_custkey
    ORDER BY load_datetime, customer_hashdiff, record_source,
    c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment
)
