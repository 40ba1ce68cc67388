WITH visits AS (
    SELECT field['Id'] AS id, field['PATIENT'] AS patient FROM ({{csv_records encounters_csv}})
),
records AS ({{exported_observations}})
SELECT avg(n_encounters) AS mean_encounters, quantile_cont(n_encounters, 0.5) AS median_encounters,
       (SELECT count(*) FROM ({{cohort records}})) AS cohort_size
FROM ({{encounter_counts visits}})
