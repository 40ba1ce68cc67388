WITH people AS MATERIALIZED ({{accepted_patients}}),
visits AS MATERIALIZED ({{accepted_encounters}}),
measurements AS MATERIALIZED ({{accepted_observations}}),
all_lines AS (
    ({{split_lines patients_csv}})
    UNION ALL ({{split_lines encounters_csv}})
    UNION ALL ({{split_lines observations_csv}})
),
counts AS ({{encounter_counts visits}})
SELECT (SELECT count(*) FROM people) AS n_patients,
       (SELECT count(*) FROM visits) AS n_encounters,
       (SELECT count(*) FROM measurements) AS n_observations,
       (SELECT count(*) FROM all_lines WHERE NOT is_header AND line_text <> '')
           - (SELECT count(*) FROM people) - (SELECT count(*) FROM visits)
           - (SELECT count(*) FROM measurements) AS n_rejected,
       (
           SELECT count(*) FROM visits v JOIN people p ON p.id = v.patient
           WHERE {{day start_at}} > deathdate
       ) AS after_death_day,
       (SELECT count(*) FROM measurements m ANTI JOIN visits v ON v.id = m.encounter)
           AS no_encounter,
       (SELECT count(*) FROM measurements m ANTI JOIN people p ON p.id = m.patient) AS no_patient,
       (SELECT avg(n_encounters) FROM counts) AS mean_encounters,
       (SELECT quantile_cont(n_encounters, 0.5) FROM counts) AS median_encounters,
       (SELECT count(*) FROM ({{cohort measurements}})) AS cohort_size,
       (SELECT count(*) FROM ({{wide_vitals measurements}})) AS wide_rows
