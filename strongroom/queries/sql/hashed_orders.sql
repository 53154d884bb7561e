-- Landed order records with their hash texts, hashes and tier, and the run that first sees them.
SELECT
    *,
    list_transform(
        [
            o_clerk, o_comment, o_orderdate::VARCHAR, o_orderpriority, o_orderstatus,
            o_shippriority::VARCHAR, o_totalprice::VARCHAR
        ],
        lambda text: nullif(upper(trim(text, ' ')), '')
    ) AS texts,
    sha1(o_orderkey::VARCHAR) AS order_hk,
    sha1(o_custkey::VARCHAR) AS customer_hk,
    sha1(nullif(coalesce(o_orderkey, -1) || '^' || coalesce(o_custkey, -1), '-1^-1'))
        AS customer_order_hk,
    sha1(array_to_string(list_transform(texts, lambda text: coalesce(text, '-1')), '^'))
        AS order_hashdiff,
    CASE
        WHEN o_totalprice >= 200000 AND o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 'Tier-1'
        WHEN o_totalprice BETWEEN 150000 AND 200000
            AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM') THEN 'Tier-2'
        ELSE 'Tier-3'
    END AS order_priority_bucket,
    CASE WHEN visible_at < '2024-03-11' THEN 1 WHEN visible_at < '2024-03-21' THEN 2 ELSE 3 END
        AS first_run
FROM landed_orders
