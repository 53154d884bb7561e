-- A replay repeats every version but a key's first, and that too unless it equals the latest.
SELECT *
FROM vault_rows
WHERE hashdiff IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY relation, hk ORDER BY load_datetime, hashdiff) > 1
    OR hashdiff <> first(hashdiff) OVER (
        PARTITION BY relation, hk ORDER BY load_datetime DESC, hashdiff DESC
    )
