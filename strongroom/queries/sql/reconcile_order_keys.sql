SELECT o_orderkey, 'gone_from_source' AS finding
FROM hub_order ANTI JOIN source_orders USING (o_orderkey)
UNION ALL
SELECT
    o_orderkey,
    if(o_orderkey < (SELECT max(o_orderkey) FROM hub_order), 'never_landed', 'awaiting_export')
FROM source_orders ANTI JOIN hub_order USING (o_orderkey)
