SELECT * EXCLUDE (filename, file_row_seq, visible_at, doc) FROM landed_customers
