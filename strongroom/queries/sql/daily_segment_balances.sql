SELECT
    as_of_date, region_name, nullif(upper(trim(c_mktsegment, ' ')), '') AS segment,
    count(*) AS customer_count, sum(c_acctbal) AS total_balance
FROM daily_customers
GROUP BY ALL
