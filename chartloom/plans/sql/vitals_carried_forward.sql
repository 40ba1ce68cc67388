SELECT * EXCLUDE (n_measured),
       CAST(
           list_count([systolic_bp, diastolic_bp, heart_rate, respiratory_rate, bmi, body_weight])
           - n_measured AS INT
       ) AS n_carried
FROM (
    SELECT patient, obs_day, {{carried systolic_bp}} AS systolic_bp,
           {{carried diastolic_bp}} AS diastolic_bp, {{carried heart_rate}} AS heart_rate,
           {{carried respiratory_rate}} AS respiratory_rate, {{carried bmi}} AS bmi,
           {{carried body_weight}} AS body_weight,
           list_count([
               d.systolic_bp, d.diastolic_bp, d.heart_rate, d.respiratory_rate, d.bmi, d.body_weight
           ]) AS n_measured
    FROM ({{wide_vitals observations}}) d
    WINDOW so_far AS (PARTITION BY patient ORDER BY obs_day)
)
