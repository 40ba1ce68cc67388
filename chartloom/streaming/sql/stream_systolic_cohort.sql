WITH history AS (
    SELECT patient, count(*) AS n FROM observations WHERE code = '8480-6' GROUP BY patient
)
SELECT patient, coalesce(n, 0) AS n_history, count(*) OVER (PARTITION BY patient) AS n_feed,
       received_at AS qualified_at
FROM observation_feed LEFT JOIN history USING (patient)
WHERE code = '8480-6' AND patient IS NOT NULL
QUALIFY n_history + row_number() OVER (PARTITION BY patient ORDER BY received_at) = 3
