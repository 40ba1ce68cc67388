WITH everything AS (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM observation_feed)
SELECT days.*,
       CASE
           WHEN fed.patient IS NULL THEN 'kept' WHEN held.patient IS NULL THEN 'inserted'
           ELSE 'updated'
       END AS row_status
FROM ({{wide_vitals everything}}) days
LEFT JOIN ({{wide_vitals observations}}) held
    ON held.patient = days.patient AND held.obs_day = days.obs_day
LEFT JOIN ({{wide_vitals observation_feed}}) fed
    ON fed.patient = days.patient AND fed.obs_day = days.obs_day
