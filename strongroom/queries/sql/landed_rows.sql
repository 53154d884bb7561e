-- The rows of both landing tables, with each record as JSON text.
SELECT
    'customer' AS feed, json_array(raw_json) AS record, ldts, rsrc, filename, file_row_seq, visible_at
FROM landing_customer
UNION ALL
SELECT 'orders', json_array(*COLUMNS('^o_')), ldts, rsrc, filename, file_row_seq, visible_at
FROM landing_orders
