-- The versions that three scheduled runs store. Each step holds a satellite as one run leaves it.
WITH RECURSIVE offers (satellite, hk, hashdiff, load_datetime, first_run) AS (
    SELECT unnest(['customer', 'unfiltered']), customer_hk, customer_hashdiff, load_datetime, first_run
    FROM customer_records
    UNION ALL
    SELECT 'order', order_hk, order_hashdiff, load_datetime, first_run FROM order_records
),
stored (step, satellite, hk, hashdiff, load_datetime, run_no) AS (
    SELECT DISTINCT 0, satellite, hk, '', '-infinity'::TIMESTAMP, 0 FROM offers
    UNION ALL
    (
        SELECT * REPLACE (step + 1 AS step) FROM stored WHERE step < 3
        UNION ALL
        SELECT step + 1, satellite, hk, offers.hashdiff, offers.load_datetime, step + 1
        FROM (
            SELECT DISTINCT ON (satellite, hk) *
            FROM stored
            WHERE step < 3
            ORDER BY load_datetime DESC, hashdiff DESC
        ) AS latest
        JOIN offers USING (satellite, hk)
        WHERE CASE satellite
            WHEN 'unfiltered' THEN first_run = step + 1
            ELSE first_run <= step + 1 AND offers.load_datetime > latest.load_datetime
        END
        QUALIFY offers.hashdiff <> lag(offers.hashdiff, 1, latest.hashdiff) OVER (
            PARTITION BY satellite, hk ORDER BY offers.load_datetime, offers.hashdiff
        )
    )
)
SELECT * EXCLUDE (step) FROM stored WHERE step = 3 AND run_no > 0
