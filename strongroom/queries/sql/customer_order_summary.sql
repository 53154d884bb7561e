SELECT *, rank() OVER (PARTITION BY nation_name ORDER BY total_price DESC) AS nation_rank
FROM (
    SELECT
        customer_id, nation_name, region_name,
        count(order_id) AS order_count,
        count(*) FILTER (order_priority_bucket = 'Tier-1') AS tier1_count,
        coalesce(sum(o_totalprice), 0) AS total_price,
        max(o_orderdate) AS last_order_date
    FROM dim_customer
    LEFT JOIN fct_customer_order USING (customer_id)
    LEFT JOIN dim_order USING (order_id)
    GROUP BY ALL
)
