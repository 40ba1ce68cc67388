WITH dictionary_sizes AS (
    SELECT column_name, sum(4 + strlen(entry_text)) AS entry_bytes
    FROM ({{dictionaries}})
    GROUP BY column_name
),
sizes AS (
    SELECT column_name,
           CASE column_name
               WHEN 'observed_at' THEN 'timestamp' WHEN 'value_text' THEN 'text' ELSE 'dictionary'
           END AS storage,
           CASE storage WHEN 'timestamp' THEN 4 * n_rows + 20 * n_filled ELSE n_bytes END AS before,
           CASE WHEN storage <> 'dictionary' THEN n_bytes ELSE coalesce(entry_bytes, 0) + n_rows
               * CASE WHEN n_distinct < 127 THEN 1 WHEN n_distinct < 32767 THEN 2 ELSE 4 END
           END AS after
    FROM ({{column_facts observations}}) LEFT JOIN dictionary_sizes USING (column_name)
)
SELECT column_name, storage, CAST(before AS BIGINT) AS bytes_before,
       CAST(after AS BIGINT) AS bytes_after, 100 * (1 - after / before) AS reduction_pct,
       10 * after <= 3 * before AS meets_target
FROM (SELECT * FROM sizes UNION ALL SELECT 'total', NULL, sum(before), sum(after) FROM sizes)
