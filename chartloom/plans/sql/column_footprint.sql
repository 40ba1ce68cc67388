SELECT table_name, column_name, data_type, n_rows,
       CAST(count(*) OVER (PARTITION BY table_name) AS INT) AS n_columns, n_bytes,
       CAST(sum(n_bytes) OVER (PARTITION BY table_name) AS BIGINT) AS table_bytes
FROM ({{all_column_facts}})
