WITH furthest AS (
    SELECT CASE
        WHEN id NOT IN (SELECT patient FROM ({{encounter_counts encounters}})) THEN 1
        WHEN id NOT IN (SELECT patient FROM ({{cohort observations}})) THEN 2
        WHEN id NOT IN (
            SELECT patient
            FROM ({{vital_days observations}})
            WHERE code = '8480-6' AND daily_mean BETWEEN low AND high
            GROUP BY patient
            HAVING count(*) >= 3
        ) THEN 3
        WHEN id IN (
            SELECT patient FROM ({{lived}}) WHERE start_day < birthdate OR start_day > deathdate
        ) THEN 4
        ELSE 5
    END AS reached
    FROM patients
)
SELECT CAST(stage_no AS INT) AS stage_no,
       (SELECT count(*) FROM furthest WHERE reached >= stage_no) AS n_patients,
       (SELECT count(*) FROM furthest WHERE reached = stage_no - 1) AS n_dropped
FROM range(1, 6) AS stages (stage_no)
