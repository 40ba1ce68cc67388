SELECT code, count(*) AS n_numeric, avg(value_num) AS value_mean,
       stddev_samp(value_num) AS value_stddev, min(value_num) AS min_value,
       quantile_cont(value_num, 0.25) AS q1, quantile_cont(value_num, 0.5) AS median_value,
       quantile_cont(value_num, 0.75) AS q3, max(value_num) AS max_value
FROM ({{readings observations}})
WHERE code IS NOT NULL AND value_num IS NOT NULL
GROUP BY code
