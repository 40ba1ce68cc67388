SELECT e.id, e.patient, e.start_at, {{day start_at}} AS start_day,
       p.id AS id_patient, p.birthdate, p.deathdate,
       (e.start_at AT TIME ZONE 'UTC') > CAST(p.deathdate AS TIMESTAMP) AS is_after_death
FROM encounters e LEFT JOIN patients p ON p.id = e.patient
