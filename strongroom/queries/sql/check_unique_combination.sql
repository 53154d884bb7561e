SELECT relation, hk, instant, count(*) AS n
FROM (
    SELECT relation, hk, load_datetime AS instant FROM vault_rows WHERE hashdiff IS NOT NULL
    UNION ALL
    SELECT 'pit_customer', customer_hk, as_of_date FROM pit_customer
)
GROUP BY ALL
HAVING n > 1
