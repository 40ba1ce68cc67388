SELECT {{day received_at}} AS received_day, count(*) AS n_rows,
       count(*) - count(value_text) AS n_no_value, count(value_text) - count(value_num) AS n_text,
       count(*) FILTER (WHERE no_encounter) AS n_no_encounter,
       count(*) FILTER (WHERE no_patient) AS n_no_patient,
       count(*) FILTER (WHERE received_at > observed_at + INTERVAL 24 HOURS) AS n_late
FROM ({{link_checks observation_feed}})
GROUP BY received_day
