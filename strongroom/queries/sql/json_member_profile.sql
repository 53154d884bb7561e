SELECT
    record_source AS rsrc,
    member.key AS member_name,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS row_count,
    min(load_datetime) AS first_ldts,
    max(load_datetime) AS last_ldts,
    member.key IN (
        'C_CUSTKEY', 'C_NAME', 'C_ADDRESS', 'C_NATIONKEY', 'C_PHONE', 'C_ACCTBAL', 'C_MKTSEGMENT',
        'C_COMMENT'
    ) AS is_mapped
FROM landed_customers, LATERAL json_each(doc) AS member
GROUP BY ALL
