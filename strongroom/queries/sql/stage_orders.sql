SELECT * EXCLUDE (filename, file_row_seq, visible_at, texts, order_priority_bucket, first_run)
FROM hashed_orders
