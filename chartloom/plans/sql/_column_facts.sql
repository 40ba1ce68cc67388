SELECT table_name, column_name, data_type,
       count(*) AS n_rows,
       count(cell) AS n_filled,
       count(DISTINCT cell) AS n_distinct,
       count({{number cell}}) AS n_numeric,
       count({{date cell}}) + count({{instant cell}}) AS n_temporal,
       count(*) FILTER (WHERE data_type = 'double' AND cell LIKE '%nan') AS n_nan,
       CAST(sum(CASE
           WHEN data_type = 'string' THEN 4 + coalesce(strlen(cell), 0)
           WHEN data_type IN ('date', 'int') THEN 4
           ELSE 8
       END) AS BIGINT) AS n_bytes
FROM ({{cells $input}})
GROUP BY table_name, column_name, data_type
