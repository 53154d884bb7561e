SELECT
    o_orderkey AS order_id,
    row_number() OVER owners AS period_no,
    o_custkey AS customer_id,
    load_datetime AS effective_from,
    lead(load_datetime) OVER owners AS effective_to,
    effective_to IS NULL AS is_current
FROM (
    SELECT o_orderkey, o_custkey, load_datetime
    FROM linked_orders
    QUALIFY o_custkey IS DISTINCT FROM
        lag(o_custkey) OVER (PARTITION BY o_orderkey ORDER BY load_datetime, o_custkey)
)
WINDOW owners AS (PARTITION BY o_orderkey ORDER BY load_datetime, o_custkey)
