SELECT
    * EXCLUDE (run_no, is_above_mark),
    NOT bool_or(is_above_mark) OVER (PARTITION BY order_hk) AS order_was_absent
FROM scheduled_order_versions
QUALIFY NOT is_above_mark
