SELECT patient, obs_day, code, n_rows, min_value, max_value
FROM ({{vital_days observations}})
WHERE n_rows > 1
