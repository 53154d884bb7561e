-- Landed customer records with their hash texts, their hashes and the run that first sees them.
SELECT
    *,
    list_transform(
        [c_acctbal::VARCHAR, c_address, c_comment, c_mktsegment, c_name, c_nationkey::VARCHAR, c_phone],
        lambda text: nullif(upper(trim(text, ' ')), '')
    ) AS texts,
    sha1(c_custkey::VARCHAR) AS customer_hk,
    sha1(array_to_string(list_transform(texts, lambda text: coalesce(text, '-1')), '^'))
        AS customer_hashdiff,
    CASE WHEN visible_at < '2024-03-11' THEN 1 WHEN visible_at < '2024-03-21' THEN 2 ELSE 3 END
        AS first_run
FROM landed_customers
