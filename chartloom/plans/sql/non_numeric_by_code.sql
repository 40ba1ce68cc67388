SELECT code, count(*) AS n_rows, count(*) - count(value_text) AS n_null,
       count(value_num) AS n_numeric, count(value_text) - count(value_num) AS n_text,
       100 * n_text / n_rows AS text_pct
FROM ({{readings observations}})
WHERE code IS NOT NULL
GROUP BY code
