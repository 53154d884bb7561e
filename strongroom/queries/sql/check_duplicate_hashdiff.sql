SELECT relation AS satellite, hk, hashdiff, count(*) AS n
FROM vault_rows
WHERE hashdiff IS NOT NULL
GROUP BY ALL
HAVING n > 1
