SELECT patient, count(*) AS n_days, min(obs_day) AS first_day, max(obs_day) AS last_day,
       regr_slope(daily_mean, (obs_day - DATE '2000-01-01') / 365.25) AS slope_per_year
FROM ({{vital_days observations}})
WHERE code = '8480-6' AND daily_mean BETWEEN low AND high
GROUP BY patient
HAVING count(*) >= 3
