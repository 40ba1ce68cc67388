SELECT table_name, column_name, n_filled, n_distinct,
       CASE WHEN data_type = 'string' THEN facts.n_numeric END AS n_numeric,
       CASE
           WHEN data_type IN ('date', 'timestamp') THEN 'temporal'
           WHEN data_type <> 'string' THEN 'numeric'
           WHEN n_filled = 0 THEN 'text'
           WHEN facts.n_numeric = n_filled THEN 'numeric'
           WHEN n_temporal = n_filled THEN 'temporal'
           WHEN 10 * facts.n_numeric >= n_filled THEN 'text'
           WHEN 2 * n_distinct <= n_rows THEN 'categorical'
           ELSE 'text'
       END AS advice
FROM ({{all_column_facts}}) facts
