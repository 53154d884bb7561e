(
    SELECT DISTINCT ON (relation, hk) relation, hk, NULL::VARCHAR AS hashdiff, load_datetime, record_source
    FROM (
        SELECT 'hub_clerk' AS relation, sha1(texts[1]) AS hk, * FROM hashed_orders
        UNION ALL
        SELECT
            'link_order_customer_clerk',
            sha1(nullif(o_orderkey || '^' || o_custkey || '^' || texts[1], '-1^-1^-1')),
            *
        FROM hashed_orders
    )
    WHERE hk IS NOT NULL
    ORDER BY load_datetime, record_source
)
UNION ALL
SELECT
    'sat_order_status', order_hk, sha1(coalesce(texts[5], '-1')) AS status, load_datetime,
    record_source
FROM order_records
QUALIFY status <> lag(status, 1, '') OVER (
    PARTITION BY order_hk ORDER BY load_datetime, status, record_source
)
