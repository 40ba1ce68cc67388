SELECT *
FROM ({{wide_vitals observation_feed}})
JOIN (
    SELECT patient, obs_day, CAST(sum(n_numeric) AS BIGINT) AS n_numeric
    FROM ({{vital_days observation_feed}})
    GROUP BY patient, obs_day
) USING (patient, obs_day)
