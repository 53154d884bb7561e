SELECT
    as_of_date,
    count(customer_hk) AS link_rows,
    count(customer_hk) FILTER (is_orphan) AS orphan_links,
    count(DISTINCT customer_hk) FILTER (is_orphan) AS missing_customers,
    min(load_datetime) FILTER (is_orphan) AS oldest_orphan
FROM (
    SELECT as_of_date, links.*, coalesce(hub.load_datetime > as_of_date, true) AS is_orphan
    FROM as_of_dates
    LEFT JOIN link_customer_order AS links ON links.load_datetime <= as_of_date
    LEFT JOIN hub_customer AS hub USING (customer_hk)
)
GROUP BY ALL
