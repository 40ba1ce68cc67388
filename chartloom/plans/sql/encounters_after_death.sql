SELECT id, patient, start_at, birthdate, deathdate, CAST(start_day - deathdate AS INT) AS days_after
FROM ({{lived}})
WHERE is_after_death
