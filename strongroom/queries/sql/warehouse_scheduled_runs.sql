WITH stored (relation, appended_in) AS (
    SELECT relation, run_no FROM hubs_incremental
    UNION ALL SELECT 'link_customer_order', run_no FROM link_incremental
    UNION ALL SELECT 'sat_customer_details', run_no FROM sat_customer_incremental
    UNION ALL SELECT 'sat_order_details', run_no FROM sat_order_incremental
    UNION ALL SELECT 'bv_sat_order', run_no FROM bv_sat_order_incremental
)
SELECT
    run_no, relation,
    count(*) FILTER (appended_in = run_no) AS inserted,
    count(*) FILTER (appended_in <= run_no) AS row_count
FROM (SELECT *, unnest([1, 2, 3, 4]) AS run_no FROM stored)
GROUP BY ALL
