WITH known AS (SELECT * FROM ({{readings observations}}) WHERE patient IS NOT NULL),
members AS (SELECT code FROM known GROUP BY code, patient HAVING count(*) >= 3),
days AS (
    SELECT code, count(*) AS n, sum(value_num) AS value_sum, value_sum / n AS mean
    FROM known
    WHERE obs_day IS NOT NULL AND value_num IS NOT NULL
    GROUP BY code, patient, obs_day
),
judged AS (
    SELECT *, CASE
        WHEN NOT isnan(low_limit) AND low_limit - mean > 1e-9 THEN 'low'
        WHEN NOT isnan(high_limit) AND mean - high_limit > 1e-9 THEN 'high'
    END AS side
    FROM analyte_limits LEFT JOIN days USING (code)
)
SELECT code, (SELECT count(*) FROM members WHERE members.code = judged.code) AS cohort_size,
       count(mean) AS n_days, count(*) FILTER (WHERE side = 'low') AS n_low,
       count(*) FILTER (WHERE side = 'high') AS n_high,
       100 * count(side) / nullif(n_days, 0) AS implausible_pct,
       sum(value_sum) / sum(n) AS mean_all,
       sum(value_sum) FILTER (WHERE side IS NULL) / sum(n) FILTER (WHERE side IS NULL)
           AS mean_plausible
FROM judged
GROUP BY code
