WITH revised AS (
    SELECT patient, total_claim_cost FROM encounters ANTI JOIN encounter_revisions USING (id)
    UNION ALL
    SELECT patient, total_claim_cost FROM ({{latest_revisions}})
)
SELECT patient,
       CASE
           WHEN a.n IS NULL THEN 'missing'
           WHEN b.n IS NULL THEN 'extra'
           WHEN a.n <> b.n OR abs(a.cost - b.cost) > 0.01 THEN 'different'
       END AS verdict,
       b.n AS n_before, a.n AS n_after, b.cost AS cost_before, a.cost AS cost_after
FROM ({{encounter_totals encounters}}) b FULL JOIN ({{encounter_totals revised}}) a USING (patient)
WHERE verdict IS NOT NULL
