WITH days AS (
    SELECT patient, obs_day, obs_day - birthdate AS age,
           max(plausible_mean) FILTER (WHERE code = '8480-6') AS systolic,
           max(plausible_mean) FILTER (WHERE code = '8462-4') AS diastolic
    FROM ({{vital_days observations}}) JOIN patients ON id = patient
    GROUP BY patient, obs_day, birthdate
    HAVING systolic IS NOT NULL AND birthdate IS NOT NULL
),
moments AS (
    SELECT avg(systolic) AS s, avg(age) AS a, avg(diastolic) AS d,
           var_pop(systolic) AS ss, var_pop(age) AS aa, covar_pop(systolic, age) AS sa,
           covar_pop(systolic, diastolic) AS sd, covar_pop(age, diastolic) AS ad
    FROM days
    WHERE diastolic IS NOT NULL
),
fit AS (
    SELECT s, a, d, (sd * aa - ad * sa) / (ss * aa - sa * sa) AS per_systolic,
           (ad * ss - sd * sa) / (ss * aa - sa * sa) AS per_day
    FROM moments
    WHERE ss * aa - sa * sa > 1e-11 * ss * aa
)
SELECT patient, obs_day, systolic AS systolic_bp,
       coalesce(diastolic, d + per_systolic * (systolic - s) + per_day * (age - a)) AS diastolic_bp,
       diastolic IS NULL AS imputed
FROM days LEFT JOIN fit ON true
