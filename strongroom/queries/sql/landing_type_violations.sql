SELECT 'customer' AS feed, filename, file_row_seq, ldts, test[1] AS field_name, test[2] AS fault
FROM (
    SELECT filename, file_row_seq, load_datetime AS ldts, unnest([
        ('raw_json', 'not_an_object', doc IS NULL),
        ('C_CUSTKEY', 'bad_number', c_custkey IS NULL AND (doc ->> '$.C_CUSTKEY') IS NOT NULL),
        ('C_NATIONKEY', 'bad_number', c_nationkey IS NULL AND (doc ->> '$.C_NATIONKEY') IS NOT NULL),
        ('C_ACCTBAL', 'bad_number', c_acctbal IS NULL AND (doc ->> '$.C_ACCTBAL') IS NOT NULL),
        ('C_NAME', 'too_long', length(c_name) > 25),
        ('C_ADDRESS', 'too_long', length(c_address) > 40),
        ('C_PHONE', 'too_long', length(c_phone) > 15),
        ('C_MKTSEGMENT', 'too_long', length(c_mktsegment) > 10),
        ('C_COMMENT', 'too_long', length(c_comment) > 117)
    ]) AS test
    FROM landed_customers
)
WHERE test[3]
UNION
SELECT 'orders', filename, file_row_seq, ldts, 'o_totalprice', 'bad_number'
FROM landing_orders
WHERE abs(o_totalprice) >= 10000000000
