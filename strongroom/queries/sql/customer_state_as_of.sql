SELECT
    c_custkey AS customer_id, as_of_date,
    c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
    load_datetime, record_source
FROM daily_customers
WHERE as_of_date = '2024-03-15 23:59:59.999'
