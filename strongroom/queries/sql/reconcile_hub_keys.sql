SELECT relation, sha1(key_text) AS hk, min(side) AS side, key_text
FROM (
    SELECT 'hub_customer', 'hub', c_custkey::VARCHAR FROM hub_customer
    UNION ALL
    SELECT 'hub_customer', 'recipe', upper(trim(doc ->> '$.C_CUSTKEY', ' ')) FROM landed_customers
    UNION ALL
    SELECT 'hub_order', 'hub', o_orderkey::VARCHAR FROM hub_order
    UNION ALL
    SELECT 'hub_order', 'recipe', o_orderkey::VARCHAR FROM landing_orders
) AS keys (relation, side, key_text)
WHERE key_text <> ''
GROUP BY relation, key_text
HAVING min(side) = max(side)
