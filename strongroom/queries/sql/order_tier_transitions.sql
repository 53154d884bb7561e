WITH starts AS (
    SELECT order_hk, order_hashdiff, load_datetime, order_priority_bucket AS to_tier
    FROM bv_sat_order
    QUALIFY to_tier <> lag(to_tier, 1, '') OVER (
        PARTITION BY order_hk ORDER BY load_datetime, order_hashdiff
    )
),
moves AS (
    SELECT *, lag(to_tier) OVER history AS from_tier, lag(load_datetime) OVER history AS since
    FROM starts
    WINDOW history AS (PARTITION BY order_hk ORDER BY load_datetime, order_hashdiff)
)
SELECT
    load_datetime::DATE AS load_day, from_tier, to_tier,
    count(*) AS transitions,
    count(DISTINCT order_hk) AS order_count,
    avg(date_diff('microsecond', since, load_datetime)) / 3600e6 AS mean_stay_hours
FROM moves
WHERE from_tier IS NOT NULL
GROUP BY ALL
