SELECT
    feed, filename, first_ldts,
    first(filename) OVER copies AS original_filename,
    first(first_ldts) OVER copies AS original_ldts,
    len(content) AS record_count
FROM (
    SELECT
        feed, filename, min(ldts) AS first_ldts,
        list_sort(list(DISTINCT file_row_seq || record::VARCHAR)) AS content
    FROM landed_rows
    GROUP BY ALL
)
WINDOW copies AS (PARTITION BY feed, content ORDER BY first_ldts, filename)
QUALIFY filename <> original_filename
