WITH signs AS ({{vital_limits}}),
days AS (
    SELECT *
    FROM ({{vital_days observations}})
    WHERE n_numeric > 0 AND (low IS NULL OR daily_mean BETWEEN low AND high)
),
shared AS (
    SELECT a.code AS code_a, b.code AS code_b, a.daily_mean AS x, b.daily_mean AS y
    FROM days a JOIN days b USING (patient, obs_day)
)
SELECT code_a, code_b, count(x) AS n_days,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (SELECT a.code AS code_a, b.code AS code_b FROM signs a JOIN signs b ON a.code < b.code)
LEFT JOIN shared USING (code_a, code_b)
GROUP BY code_a, code_b
