-- Landed order records, typed, with their file lineage.
SELECT
    o_orderkey, o_custkey, o_orderstatus, try_cast(o_totalprice AS DECIMAL(12, 2)) AS o_totalprice,
    o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment,
    ldts AS load_datetime, rsrc AS record_source, filename, file_row_seq, visible_at
FROM landing_orders
