-- Source keys are unique, so every size follows from four counts.
WITH runs AS (
    SELECT
        unnest([1, 2]) AS run_no,
        unnest([1, 3]) AS days,
        (SELECT count(*) FROM source_customer) AS customers,
        count(*) AS orders,
        count(o_custkey) FILTER (o_orderkey <> -1 OR o_custkey <> -1) AS links,
        count(c_custkey) FILTER (o_orderkey <> -1 OR o_custkey <> -1) AS facts
    FROM source_orders
    LEFT JOIN source_customer ON c_custkey = o_custkey
)
SELECT
    run_no, size.key AS relation, size.value AS row_count,
    CASE
        WHEN row_count = 0 THEN NULL
        WHEN relation IN ('as_of_dates', 'pit_customer')
            THEN TIMESTAMP '2024-03-28 23:59:59.999' + to_days(days)
        ELSE TIMESTAMP '2024-03-29 06:00:00'
    END AS latest_time
FROM (
    SELECT run_no, days, unnest(map_entries(MAP {
        'hub_customer': customers, 'sat_customer_details': customers,
        'bv_sat_customer': customers, 'dim_customer': customers,
        'hub_order': orders, 'sat_order_details': orders, 'bv_sat_order': orders, 'dim_order': orders,
        'link_customer_order': links, 'fct_customer_order': facts,
        'as_of_dates': days * least(customers, 1), 'pit_customer': days * customers
    })) AS size
    FROM runs
)
