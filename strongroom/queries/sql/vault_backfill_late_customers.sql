WITH loaded_customers AS (
    SELECT c_custkey, unnest(if(place <= 10, [1, 2, 3, 4], [4])) AS run_no
    FROM (SELECT *, row_number() OVER (ORDER BY c_custkey) AS place FROM source_customer)
),
loaded_orders AS (
    SELECT
        if(o_orderkey = -1 AND o_custkey = -1, NULL, o_custkey) AS c_custkey,
        unnest(if(half = 1, [1, 2, 3, 4], [2, 3, 4])) AS run_no
    FROM (SELECT *, ntile(2) OVER (ORDER BY o_orderkey) AS half FROM source_orders)
),
customer_counts AS (
    SELECT run_no, count(*) AS customers FROM loaded_customers GROUP BY ALL
)
SELECT
    run_no,
    any_value(customers) AS hub_customer_rows,
    count(*) AS hub_order_rows,
    count(loaded_orders.c_custkey) AS link_rows,
    hub_customer_rows AS sat_customer_rows,
    hub_order_rows AS sat_order_rows,
    count(loaded_customers.c_custkey) AS fact_rows,
    link_rows - fact_rows AS orphan_links
FROM loaded_orders
LEFT JOIN loaded_customers USING (run_no, c_custkey)
JOIN customer_counts USING (run_no)
GROUP BY run_no
