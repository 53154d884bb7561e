SELECT (row_number() OVER (ORDER BY o_orderkey) + 999) // 1000 AS batch_no, * REPLACE (
    nullif(o_orderstatus, '') AS o_orderstatus,
    nullif(o_orderpriority, '') AS o_orderpriority,
    nullif(o_clerk, '') AS o_clerk,
    nullif(o_comment, '') AS o_comment
)
FROM source_orders
WHERE coalesce(o_orderkey > (SELECT max(o_orderkey) FROM landing_orders), true)
