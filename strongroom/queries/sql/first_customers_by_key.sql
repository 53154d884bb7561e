SELECT *, TIMESTAMP '2024-03-31 06:00:00' AS load_datetime, 'CUSTOMER_SYSTEM' AS record_source
FROM source_customer
ORDER BY c_custkey
LIMIT 10
