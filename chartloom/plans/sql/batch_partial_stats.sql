SELECT batch_no, code, count(value_num) AS n_numeric, coalesce(sum(value_num), 0) AS value_sum
FROM ({{readings observation_feed}})
WHERE code IS NOT NULL
GROUP BY batch_no, code
