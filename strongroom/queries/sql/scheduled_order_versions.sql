-- The order records that three scheduled runs store, and whether each beats the high-water mark.
WITH versions AS (
    SELECT DISTINCT ON (hk, hashdiff, load_datetime) records.*, run_no
    FROM scheduled_versions
    JOIN order_records AS records USING (load_datetime)
    WHERE satellite = 'order' AND hk = order_hk AND hashdiff = order_hashdiff AND first_run <= run_no
    ORDER BY record_source,
    o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment
)
SELECT
    order_hk, load_datetime,
    o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment,
    order_hashdiff, record_source, order_priority_bucket, run_no,
    coalesce(load_datetime > (
        SELECT max(earlier.load_datetime) FROM versions AS earlier
        WHERE earlier.run_no < versions.run_no
    ), true) AS is_above_mark
FROM versions
