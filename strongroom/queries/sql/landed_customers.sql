-- Landed customer records, typed, with their file lineage.
SELECT
    try_cast(try_cast(numbers[1] AS DECIMAL(19, 0)) AS BIGINT) AS c_custkey,
    doc ->> '$.C_NAME' AS c_name,
    doc ->> '$.C_ADDRESS' AS c_address,
    try_cast(try_cast(numbers[2] AS DECIMAL(19, 0)) AS BIGINT) AS c_nationkey,
    doc ->> '$.C_PHONE' AS c_phone,
    try_cast(numbers[3] AS DECIMAL(12, 2)) AS c_acctbal,
    doc ->> '$.C_MKTSEGMENT' AS c_mktsegment,
    doc ->> '$.C_COMMENT' AS c_comment,
    ldts AS load_datetime, rsrc AS record_source, filename, file_row_seq, visible_at, doc
FROM (
    SELECT
        *,
        CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{') THEN raw_json END AS doc,
        list_transform(
            [doc ->> '$.C_CUSTKEY', doc ->> '$.C_NATIONKEY', doc ->> '$.C_ACCTBAL'],
            lambda text: regexp_extract(text, '^ *([+-]?[0-9.]+([eE][+-]?[0-9]+)?) *$', 1)
        ) AS numbers
    FROM landing_customer
)
