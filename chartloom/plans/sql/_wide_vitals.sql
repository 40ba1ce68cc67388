SELECT patient, obs_day,
       max(daily_mean) FILTER (WHERE code = '8480-6') AS systolic_bp,
       max(daily_mean) FILTER (WHERE code = '8462-4') AS diastolic_bp,
       max(daily_mean) FILTER (WHERE code = '8867-4') AS heart_rate,
       max(daily_mean) FILTER (WHERE code = '9279-1') AS respiratory_rate,
       max(daily_mean) FILTER (WHERE code = '39156-5') AS bmi,
       max(daily_mean) FILTER (WHERE code = '29463-7') AS body_weight
FROM ({{vital_days $input}})
WHERE n_numeric > 0
GROUP BY patient, obs_day
