WITH latest AS ({{latest_revisions}}),
current_encounters AS (
    SELECT * EXCLUDE (revision_id, exported_at), revision_id FROM latest
    UNION ALL
    SELECT *, NULL FROM encounters WHERE id NOT IN (SELECT id FROM latest)
),
all_observations AS (
    SELECT *, NULL::INTEGER AS batch_no FROM observations
    UNION ALL
    SELECT * EXCLUDE (batch_no, received_at), batch_no FROM observation_feed
)
SELECT o.* EXCLUDE (batch_no)
           RENAME (patient AS patient_obs, code AS code_obs, description AS description_obs),
       e.* EXCLUDE (revision_id)
           RENAME (patient AS patient_enc, code AS code_enc, description AS description_enc),
       CASE WHEN e.id IS NULL THEN 'left_only' ELSE 'both' END AS merge_obs_enc,
       p.* RENAME (id AS id_patient),
       CASE WHEN p.id IS NULL THEN 'left_only' ELSE 'both' END AS merge_patient,
       o.batch_no, e.revision_id
FROM all_observations o
LEFT JOIN current_encounters e ON e.id = o.encounter
LEFT JOIN patients p ON p.id = o.patient
