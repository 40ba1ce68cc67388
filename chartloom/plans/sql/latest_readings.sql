SELECT patient, code, observed_at AS last_at, avg(value_num) AS last_reading,
       lag(observed_at) OVER series AS previous_at,
       lag(avg(value_num)) OVER series AS previous_reading
FROM ({{readings observations}})
WHERE patient IS NOT NULL AND code IS NOT NULL AND observed_at IS NOT NULL
  AND value_num IS NOT NULL
GROUP BY patient, code, observed_at
WINDOW series AS (PARTITION BY patient, code ORDER BY observed_at)
QUALIFY lead(observed_at) OVER series IS NULL
