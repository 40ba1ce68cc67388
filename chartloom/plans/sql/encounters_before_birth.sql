SELECT id, patient, start_at, birthdate, deathdate,
       CAST(birthdate - start_day AS INT) AS days_before
FROM ({{lived}})
WHERE start_day < birthdate
