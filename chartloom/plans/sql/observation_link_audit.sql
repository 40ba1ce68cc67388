SELECT CASE
           WHEN o.encounter IS NULL THEN 'null_encounter'
           WHEN e.id IS NULL THEN 'unknown_encounter'
           WHEN o.patient <> e.patient THEN 'other_patient'
           WHEN observed_at < start_at THEN 'before_start'
           WHEN observed_at > stop_at THEN 'after_stop'
           WHEN o.patient = e.patient AND observed_at BETWEEN start_at AND stop_at THEN 'ok'
           ELSE 'incomplete'
       END AS verdict,
       count(*) AS n_rows, count(DISTINCT o.patient) AS n_patients
FROM observations o LEFT JOIN encounters e ON e.id = o.encounter
GROUP BY verdict
