SELECT patient, observed_at, obs_day, code, value_text, value_num
FROM ({{readings observations}}) JOIN ({{vital_limits}}) USING (code)
