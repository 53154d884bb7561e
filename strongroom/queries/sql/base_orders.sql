SELECT * EXCLUDE (filename, file_row_seq, visible_at) FROM landed_orders
