SELECT count(*) AS n_encounters, count(*) - count(id_patient) AS no_patient,
       count(*) FILTER (WHERE start_day < birthdate) AS before_birth,
       count(*) FILTER (WHERE is_after_death) AS after_death,
       count(*) FILTER (WHERE start_day > deathdate) AS after_death_day,
       after_death - after_death_day AS same_day
FROM ({{lived}})
