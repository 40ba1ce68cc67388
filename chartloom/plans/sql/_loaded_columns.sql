SELECT table_name, column_name, inferred_type, n_records AS n_rows, n_records - n_filled AS n_null,
       CASE inferred_type
           WHEN 'integer' THEN count(DISTINCT coalesce(TRY_CAST(cell AS BIGINT)::VARCHAR, cell))
           WHEN 'number' THEN count(DISTINCT amount)
           WHEN 'text' THEN count(DISTINCT cell)
           ELSE count(DISTINCT moment)
       END AS n_distinct,
       min(amount) AS min_number, max(amount) AS max_number,
       min(moment) AS min_at, max(moment) AS max_at
FROM (
    SELECT *,
           CASE WHEN inferred_type IN ('integer', 'number') THEN CAST(cell AS DOUBLE) END AS amount,
           CASE WHEN inferred_type IN ('date', 'timestamp')
               THEN coalesce({{instant cell}}, CAST({{date cell}} AS TIMESTAMP) AT TIME ZONE 'UTC')
           END AS moment
    FROM ({{inferred_types $input}}) LEFT JOIN ({{csv_cells $input}}) ON name = column_name
)
GROUP BY table_name, column_name, inferred_type, n_records, n_filled
