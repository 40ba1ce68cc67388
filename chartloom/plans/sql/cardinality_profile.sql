SELECT column_name, n_bytes, n_distinct, n_distinct / n_rows AS distinct_ratio,
       CAST(row_number() OVER (ORDER BY n_bytes DESC, column_name) AS INT) AS rank_no
FROM ({{column_facts observations}})
