SELECT
    days.*,
    versions.customer_hk AS sat_customer_details_pk,
    versions.load_datetime AS sat_customer_details_ldts
FROM customer_days AS days
LEFT JOIN daily_customers AS versions USING (customer_hk, as_of_date)
