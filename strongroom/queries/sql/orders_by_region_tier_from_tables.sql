SELECT
    r_name AS region_name,
    n_name AS nation_name,
    CASE
        WHEN o_totalprice >= 200000 AND o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 'Tier-1'
        WHEN o_totalprice BETWEEN 150000 AND 200000
            AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM') THEN 'Tier-2'
        ELSE 'Tier-3'
    END AS order_priority_bucket,
    count(*) AS cnt_orders
FROM stage_conformed_orders
JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
WHERE customer_order_hk IS NOT NULL
GROUP BY ALL
ORDER BY ALL
