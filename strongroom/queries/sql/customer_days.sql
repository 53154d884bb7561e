-- Every customer with every day of the spine.
SELECT customer_hk, unnest((SELECT list(as_of_date) FROM as_of_dates)) AS as_of_date
FROM hub_customer
