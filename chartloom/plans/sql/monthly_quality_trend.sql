SELECT CAST(date_trunc('month', obs_day) AS DATE) AS obs_month, count(*) AS n_rows,
       count(*) - count(value_text) AS n_no_value, count(value_text) - count(value_num) AS n_text,
       count(*) - count(units) AS n_no_units,
       count(*) FILTER (WHERE no_encounter) AS n_no_encounter,
       count(*) FILTER (WHERE no_patient) AS n_no_patient,
       count(*) FILTER (WHERE obs_day < birthdate OR obs_day > deathdate) AS n_outside_life
FROM ({{link_checks observations}})
WHERE observed_at IS NOT NULL
GROUP BY obs_month
