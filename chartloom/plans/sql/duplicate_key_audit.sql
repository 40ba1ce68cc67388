SELECT key_name, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(sum(n - 1) AS BIGINT) AS surplus_rows,
       max(n) AS largest_group
FROM (
    SELECT 'patient_id' AS key_name, count(*) AS n FROM patients GROUP BY id
    UNION ALL
    SELECT 'encounter_id', count(*) FROM encounters GROUP BY id
    UNION ALL
    SELECT 'revised_encounter_id', count(*) FROM encounter_revisions GROUP BY id
    UNION ALL
    SELECT 'reading', count(*) FROM observations GROUP BY patient, observed_at, code
    UNION ALL
    SELECT 'whole_observation', n FROM (SELECT *, count(*) AS n FROM observations GROUP BY ALL)
)
GROUP BY key_name
