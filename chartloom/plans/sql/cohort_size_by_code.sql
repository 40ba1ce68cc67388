SELECT code, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_patients,
       count(*) FILTER (WHERE n >= 3) AS cohort_size,
       count(*) FILTER (WHERE n_days >= 3) AS cohort_size_by_days
FROM (
    SELECT code, patient, count(*) AS n, count(DISTINCT {{day observed_at}}) AS n_days
    FROM observations
    WHERE code IS NOT NULL AND patient IS NOT NULL
    GROUP BY code, patient
)
GROUP BY code
