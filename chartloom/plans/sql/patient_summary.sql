SELECT p.id, ethnicity, gender, care.*, measured.*, n_systolic >= 3 AS in_cohort
FROM patients p,
LATERAL (
    SELECT count(*) AS n_encounters, min(start_at) AS first_start, max(start_at) AS last_start,
           CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(24, 2)) AS total_cost
    FROM encounters
    WHERE patient = p.id
) care,
LATERAL (
    SELECT count(*) AS n_observations, count(DISTINCT code) AS n_codes,
           count(*) FILTER (WHERE code = '8480-6') AS n_systolic,
           avg(value_num) FILTER (WHERE code = '8480-6') AS mean_systolic
    FROM ({{readings observations}})
    WHERE patient = p.id
) measured
