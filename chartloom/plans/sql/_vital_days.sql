SELECT patient, obs_day, code, low, high,
       count(*) AS n_rows,
       count(value_num) AS n_numeric,
       count(*) FILTER (WHERE value_num < low OR value_num > high) AS n_outside,
       avg(value_num) AS daily_mean,
       avg(value_num) FILTER (WHERE value_num BETWEEN low AND high) AS plausible_mean,
       min(value_num) AS min_value,
       max(value_num) AS max_value
FROM ({{readings $input}}) JOIN ({{vital_limits}}) USING (code)
WHERE patient IS NOT NULL AND obs_day IS NOT NULL
GROUP BY patient, obs_day, code, low, high
