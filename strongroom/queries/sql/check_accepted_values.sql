SELECT column_name, bad_value, count(*) AS n
FROM dim_order
UNPIVOT (bad_value FOR column_name IN (order_priority_bucket, o_orderpriority, o_orderstatus))
WHERE NOT list_contains(
    CASE column_name
        WHEN 'order_priority_bucket' THEN ['Tier-1', 'Tier-2', 'Tier-3']
        WHEN 'o_orderpriority' THEN ['1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW']
        ELSE ['F', 'O', 'P']
    END,
    bad_value
)
GROUP BY ALL
