SELECT * EXCLUDE (is_above_mark) FROM scheduled_order_versions WHERE is_above_mark
