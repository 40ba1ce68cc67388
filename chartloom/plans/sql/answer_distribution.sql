SELECT code, value_text, count(*) AS n_rows, count(DISTINCT patient) AS n_patients,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY code) AS share_pct
FROM ({{readings observations}})
WHERE code IS NOT NULL AND value_text IS NOT NULL AND value_num IS NULL
GROUP BY code, value_text
