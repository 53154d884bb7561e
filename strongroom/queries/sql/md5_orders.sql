-- Landed order records with MD5 hashes, "||" between parts and "^^" for a missing one.
SELECT * REPLACE (
    md5(o_orderkey::VARCHAR) AS order_hk,
    md5(o_custkey::VARCHAR) AS customer_hk,
    md5(nullif(
        coalesce(o_orderkey::VARCHAR, '^^') || '||' || coalesce(o_custkey::VARCHAR, '^^'), '^^||^^'
    )) AS customer_order_hk,
    md5(array_to_string(list_transform(texts, lambda text: coalesce(text, '^^')), '||'))
        AS order_hashdiff
), order_hk AS sha1_order_hk, customer_order_hk AS sha1_link_hk, order_hashdiff AS sha1_hashdiff
FROM hashed_orders
