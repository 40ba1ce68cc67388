SELECT *,
       coalesce(systolic_bp NOT BETWEEN 40 AND 300, false) AS systolic_flag,
       coalesce(diastolic_bp NOT BETWEEN 20 AND 200, false) AS diastolic_flag,
       coalesce(heart_rate NOT BETWEEN 20 AND 250, false) AS heart_rate_flag,
       coalesce(respiratory_rate NOT BETWEEN 5 AND 80, false) AS respiratory_flag
FROM ({{wide_vitals observations}})
