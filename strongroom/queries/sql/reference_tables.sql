SELECT *, TIMESTAMP '2024-03-31 06:00:00' AS load_datetime, 'STATIC_REFERENCE' AS record_source
FROM (
    SELECT 'ref_nation', n_nationkey, n_name, n_regionkey, n_comment FROM source_nation
    UNION ALL
    SELECT 'ref_region', r_regionkey, r_name, NULL, r_comment FROM source_region
) AS lookups (relation, ref_key, ref_name, region_key, ref_comment)
