SELECT ethnicity, gender, count(DISTINCT id) AS n_patients
FROM patients
WHERE ethnicity IS NOT NULL AND gender IS NOT NULL
GROUP BY ethnicity, gender
