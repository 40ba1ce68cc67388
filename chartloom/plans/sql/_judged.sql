SELECT patient, observed_at, code, value_num,
       CASE
           WHEN NOT isnan(low_limit) AND value_num < low_limit THEN 'low'
           WHEN NOT isnan(high_limit) AND value_num > high_limit THEN 'high'
       END AS side
FROM ({{readings $input}}) JOIN analyte_limits USING (code)
WHERE value_num IS NOT NULL
