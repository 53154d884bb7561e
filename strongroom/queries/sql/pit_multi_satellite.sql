WITH changes AS (
    SELECT
        customer_hk, load_datetime, satellite,
        sha1(array_to_string(list_transform(parts, lambda i: coalesce(texts[i], '-1')), '^')) AS hashdiff
    FROM (
        SELECT
            *,
            unnest(['contact', 'account']) AS satellite,
            unnest([[2, 5, 6, 7], [1, 3, 4]]) AS parts
        FROM customer_records
    )
    QUALIFY hashdiff <> lag(hashdiff, 1, '') OVER (
        PARTITION BY satellite, customer_hk ORDER BY load_datetime, hashdiff
    )
)
SELECT
    days.*,
    contact.customer_hk AS sat_contact_pk, contact.load_datetime AS sat_contact_ldts,
    account.customer_hk AS sat_account_pk, account.load_datetime AS sat_account_ldts
FROM customer_days AS days
ASOF LEFT JOIN (FROM changes WHERE satellite = 'contact') AS contact
    ON contact.customer_hk = days.customer_hk AND contact.load_datetime <= as_of_date
ASOF LEFT JOIN (FROM changes WHERE satellite = 'account') AS account
    ON account.customer_hk = days.customer_hk AND account.load_datetime <= as_of_date
