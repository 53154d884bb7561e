SELECT
    order_hk,
    min(load_datetime) AS load_datetime,
    order_hashdiff,
    first(filename ORDER BY load_datetime, filename) AS filename,
    first(file_row_seq ORDER BY load_datetime, filename, file_row_seq) AS file_row_seq,
    count(*) AS deliveries,
    max(load_datetime) AS last_seen
FROM (
    SELECT *, count(*) FILTER (hashdiff_before IS DISTINCT FROM order_hashdiff) OVER (
        PARTITION BY order_hk ORDER BY load_datetime, order_hashdiff
    ) AS version_no
    FROM order_records
)
GROUP BY order_hk, order_hashdiff, version_no
