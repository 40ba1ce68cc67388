SELECT join_name,
       CASE join_name
           WHEN 'encounters_patients' THEN (SELECT count(*) FROM encounters)
           ELSE (SELECT count(*) FROM observations)
       END AS rows_before,
       count(*) AS rows_after, count(found) AS n_matched, count(*) - count(wanted) AS n_null_key,
       count(wanted) - count(found) AS n_orphan,
       100 * (count(*) - count(found)) / count(*) AS unmatched_pct
FROM (
    SELECT 'observations_encounters' AS join_name, o.encounter AS wanted, e.id AS found
    FROM observations o LEFT JOIN encounters e ON e.id = o.encounter
    UNION ALL
    SELECT 'observations_patients', o.patient, p.id
    FROM observations o LEFT JOIN patients p ON p.id = o.patient
    UNION ALL
    SELECT 'encounters_patients', e.patient, p.id
    FROM encounters e LEFT JOIN patients p ON p.id = e.patient
)
GROUP BY join_name
