SELECT DISTINCT ON (c_custkey) customer_hk, c_custkey, load_datetime, record_source
FROM hashed_customers
WHERE c_custkey IS NOT NULL
ORDER BY load_datetime, record_source
