SELECT code, units, count(*) AS n_numeric, quantile_cont(value_num, 0.5) AS median_value,
       row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, units) = 1 AS is_usual
FROM ({{readings observations}})
WHERE code IS NOT NULL AND units IS NOT NULL AND value_num IS NOT NULL
GROUP BY code, units
QUALIFY count(*) OVER (PARTITION BY code) > 1
