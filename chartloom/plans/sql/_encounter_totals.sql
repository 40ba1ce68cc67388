SELECT patient, count(*) AS n, CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(24, 2)) AS cost
FROM $input
WHERE patient IS NOT NULL
GROUP BY patient
