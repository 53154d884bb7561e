-- The order records that name both an order and a customer.
SELECT *
FROM hashed_orders
WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND (o_orderkey <> -1 OR o_custkey <> -1)
