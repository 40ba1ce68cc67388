SELECT patient, obs_day, code, n_numeric, n_outside, daily_mean
FROM ({{vital_days observations}})
WHERE n_outside > 0 AND daily_mean BETWEEN low AND high
