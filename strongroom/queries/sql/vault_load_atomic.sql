WITH stored AS (
    SELECT relation, run_no, load_datetime FROM hubs_incremental WHERE relation = 'hub_order'
    UNION ALL SELECT 'link_customer_order', run_no, load_datetime FROM link_incremental
    UNION ALL SELECT 'sat_order_details', run_no, load_datetime FROM sat_order_incremental
)
SELECT
    moment, relation,
    count(*) FILTER (run_no <= published) AS row_count,
    max(load_datetime) FILTER (run_no <= published) AS latest_time
FROM (
    SELECT
        *,
        unnest(['after_run_1', 'after_stop', 'after_restart', 'after_run_3']) AS moment,
        unnest([1, 1, 2, 3]) AS published
    FROM stored
)
GROUP BY ALL
