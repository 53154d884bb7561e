SELECT
    unnest(generate_series(first_day, least(DATE '2024-03-31', first_day + 3659), INTERVAL 1 DAY))
        + INTERVAL '23:59:59.999' AS as_of_date
FROM (SELECT min(load_datetime)::DATE AS first_day FROM customer_versions)
