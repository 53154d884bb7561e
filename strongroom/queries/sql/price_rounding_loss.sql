SELECT
    CASE
        WHEN price >= 200000 AND o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 'Tier-1'
        WHEN price BETWEEN 150000 AND 200000
            AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM') THEN 'Tier-2'
        ELSE 'Tier-3'
    END AS exact_tier,
    order_priority_bucket AS landed_tier,
    count(*) AS order_count,
    count(*) FILTER (o_totalprice <> price) AS rounded_count,
    sum(o_totalprice - price) AS net_difference,
    sum(abs(o_totalprice - price)) AS abs_difference
FROM dim_order
JOIN (SELECT o_orderkey AS order_id, o_totalprice AS price FROM source_orders) USING (order_id)
WHERE o_totalprice = round(price)
GROUP BY ALL
