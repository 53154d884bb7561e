WITH files AS (
    SELECT
        feed, filename, min(ldts) AS first_ldts, max(visible_at) AS last_visible_at,
        count(*) AS row_count,
        count(*) - count(DISTINCT file_row_seq) AS repeated_rows,
        greatest(max(file_row_seq), 0) - count(DISTINCT file_row_seq) FILTER (file_row_seq > 0)
            AS missing_rows
    FROM landed_rows
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM files AS other
    WHERE other.feed = files.feed
        AND other.first_ldts > files.first_ldts
        AND other.last_visible_at < files.last_visible_at
) AS is_late
FROM files
