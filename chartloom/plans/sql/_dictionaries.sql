SELECT column_name, entry_text,
       row_number() OVER (PARTITION BY column_name ORDER BY entry_text) - 1 AS entry_no,
       count(*) AS n_rows
FROM ({{encoded_cells observations}})
GROUP BY column_name, entry_text
