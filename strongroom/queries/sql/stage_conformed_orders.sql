SELECT
    *,
    TIMESTAMP '2024-03-31 06:00:00' AS load_datetime,
    'ORDERS_SYSTEM' AS record_source,
    sha1(o_orderkey::VARCHAR) AS order_hk,
    sha1(o_custkey::VARCHAR) AS customer_hk,
    sha1(nullif(o_orderkey || '^' || coalesce(o_custkey, -1), '-1^-1')) AS customer_order_hk,
    sha1(array_to_string(list_transform(
        [o_orderdate::VARCHAR, o_orderpriority, o_orderstatus, o_totalprice::VARCHAR],
        lambda text: coalesce(nullif(upper(trim(text, ' ')), ''), '-1')
    ), '^')) AS order_hashdiff
FROM (
    SELECT * REPLACE (
        try_cast(o_totalprice::VARCHAR AS DECIMAL(12, 2)) AS o_totalprice,
        o_orderdate::DATE AS o_orderdate
    )
    FROM orders
)
