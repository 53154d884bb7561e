-- Each customer's version at the end of every day on which it has one.
SELECT *
FROM as_of_dates
JOIN customer_versions ON as_of_date >= load_datetime AND as_of_date < coalesce(valid_to, 'infinity')
