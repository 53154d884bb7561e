SELECT relation, load_datetime::DATE AS load_day, count(*) AS row_count
FROM (
    SELECT relation, load_datetime FROM vault_rows
    UNION ALL SELECT 'bv_sat_customer', load_datetime FROM bv_sat_customer
    UNION ALL SELECT 'bv_sat_order', load_datetime FROM bv_sat_order
    UNION ALL SELECT 'as_of_dates', as_of_date FROM as_of_dates
    UNION ALL SELECT 'pit_customer', as_of_date FROM pit_customer
    UNION ALL SELECT 'dim_customer', effective_dts FROM dim_customer
    UNION ALL SELECT 'dim_order', effective_dts FROM dim_order
    UNION ALL SELECT 'fct_customer_order', effective_dts FROM fct_customer_order
)
GROUP BY ALL
