WITH all_cells AS (
    {{cells patients}} UNION ALL {{cells encounters}} UNION ALL {{cells observations}}
),
dictionaries AS (
    SELECT table_name, column_name, coalesce(sum(4 + strlen(cell)), 0) AS entry_bytes
    FROM (SELECT DISTINCT * FROM all_cells)
    WHERE CASE table_name
        WHEN 'patients' THEN column_name IN (
            'name_prefix', 'name_suffix', 'marital', 'race', 'ethnicity', 'gender', 'city',
            'state_name', 'county'
        )
        WHEN 'encounters' THEN column_name IN ('encounterclass', 'description', 'reasondescription')
        ELSE column_name NOT IN ('observed_at', 'value_text')
    END
    GROUP BY ALL
)
SELECT coalesce(table_name, 'total') AS table_name,
       CAST(sum(CASE data_type
           WHEN 'date' THEN 4 * n_rows + 10 * n_filled
           WHEN 'timestamp' THEN 4 * n_rows + 20 * n_filled
           ELSE n_bytes
       END) AS BIGINT) AS bytes_before,
       CAST(sum(coalesce(
           entry_bytes
           + n_rows * CASE WHEN n_distinct < 127 THEN 1 WHEN n_distinct < 32767 THEN 2 ELSE 4 END,
           n_bytes
       )) AS BIGINT) AS bytes_after,
       100 * (1 - bytes_after / bytes_before) AS reduction_pct,
       10 * bytes_after <= 3 * bytes_before AS meets_target
FROM ({{all_column_facts}}) facts LEFT JOIN dictionaries USING (table_name, column_name)
GROUP BY ROLLUP (facts.table_name)
