SELECT code, count(value_num) AS n_numeric, coalesce(sum(value_num), 0) AS value_sum,
       avg(value_num) AS value_mean
FROM (SELECT code, {{number value_text}} AS value_num FROM $input)
WHERE code IS NOT NULL
GROUP BY code
