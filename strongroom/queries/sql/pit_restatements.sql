SELECT
    customer_hk, as_of_date,
    max(load_datetime) FILTER (run_no < 3) AS old_ldts,
    max(load_datetime) AS new_ldts
FROM sat_customer_incremental
JOIN as_of_dates ON load_datetime <= as_of_date
WHERE as_of_date < '2024-03-21'
GROUP BY ALL
HAVING old_ldts IS DISTINCT FROM new_ldts
