WITH facts AS ({{all_column_facts}}),
findings AS (
    SELECT 'missing' AS check_name, table_name, column_name, n_rows,
           n_rows - n_filled + n_nan AS n_found
    FROM facts
    UNION ALL
    SELECT 'duplicate_id', table_name, column_name, n_rows, n_rows - n_distinct
    FROM facts
    WHERE table_name = 'patients' AND column_name = 'id'
    UNION ALL
    SELECT 'non_numeric', table_name, column_name, n_rows, n_filled - n_numeric
    FROM facts
    WHERE column_name = 'value_text'
)
SELECT * EXCLUDE (hundredths, twice_rest),
       (hundredths + CASE
           WHEN twice_rest > n_rows THEN 1 WHEN twice_rest = n_rows THEN hundredths % 2 ELSE 0
       END) / 100 AS found_pct
FROM (
    SELECT *, 10000 * n_found // n_rows AS hundredths, 2 * (10000 * n_found % n_rows) AS twice_rest
    FROM findings
)
