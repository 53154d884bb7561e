SELECT (key_rank + 999) // 1000 AS batch_no, *
FROM (SELECT row_number() OVER (ORDER BY o_orderkey) AS key_rank, * FROM source_orders)
