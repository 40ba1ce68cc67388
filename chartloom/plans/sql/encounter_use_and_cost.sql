SELECT start_year, encounterclass, CAST(sum(n) AS BIGINT) AS n_encounters, count(*) AS n_patients,
       avg(n) AS mean_encounters, quantile_cont(n, 0.5) AS median_encounters,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(24, 2)) AS total_cost,
       CAST(coalesce(sum(coverage), 0) AS DECIMAL(24, 2)) AS total_coverage
FROM (
    SELECT CAST(year({{day start_at}}) AS INT) AS start_year, encounterclass, patient,
           count(*) AS n, sum(total_claim_cost) AS cost, sum(payer_coverage) AS coverage
    FROM encounters
    WHERE start_at IS NOT NULL AND encounterclass IS NOT NULL AND patient IS NOT NULL
    GROUP BY ALL
)
GROUP BY start_year, encounterclass
