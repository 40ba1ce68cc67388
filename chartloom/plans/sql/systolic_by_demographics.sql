WITH banded AS (
    SELECT ethnicity, gender, {{age obs_day}} // 10 * 10 AS age_band, patient, value_num
    FROM ({{readings observations}}) JOIN patients ON id = patient
    WHERE code = '8480-6' AND value_num IS NOT NULL AND obs_day >= birthdate
      AND ethnicity IS NOT NULL AND gender IS NOT NULL
),
by_patient AS (
    SELECT ethnicity, gender, age_band, avg(mean) AS mean_of_means
    FROM (SELECT * EXCLUDE (value_num), avg(value_num) AS mean FROM banded GROUP BY ALL)
    GROUP BY ALL
)
SELECT ethnicity, gender, age_band, count(DISTINCT patient) AS n_patients, count(*) AS n_numeric,
       avg(value_num) AS pooled_mean, quantile_cont(value_num, 0.5) AS median_value, mean_of_means
FROM banded JOIN by_patient USING (ethnicity, gender, age_band)
GROUP BY ALL
