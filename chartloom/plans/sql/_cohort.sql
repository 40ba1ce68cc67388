SELECT patient, count(*) AS n_rows, min(observed_at) AS first_at, max(observed_at) AS last_at
FROM $input
WHERE code = '8480-6' AND patient IS NOT NULL
GROUP BY patient
HAVING count(*) >= 3
