SELECT patient, count(DISTINCT id) AS n_encounters
FROM $input
WHERE patient IS NOT NULL
GROUP BY patient
