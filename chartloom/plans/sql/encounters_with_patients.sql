SELECT e.id, patient, start_at, encounterclass, p.id AS id_patient, birthdate, deathdate,
       ethnicity, gender, CASE WHEN p.id IS NULL THEN 'left_only' ELSE 'both' END AS merge_patient,
       {{age start_day}} AS age_years
FROM (SELECT *, {{day start_at}} AS start_day FROM encounters) e
LEFT JOIN patients p ON p.id = e.patient
