SELECT * EXCLUDE (filename, file_row_seq, visible_at, doc, texts, first_run) FROM hashed_customers
