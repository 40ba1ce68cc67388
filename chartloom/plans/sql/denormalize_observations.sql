SELECT o.* RENAME (patient AS patient_obs, code AS code_obs, description AS description_obs),
       e.* RENAME (patient AS patient_enc, code AS code_enc, description AS description_enc),
       CASE WHEN e.id IS NULL THEN 'left_only' ELSE 'both' END AS merge_obs_enc,
       p.* RENAME (id AS id_patient),
       CASE WHEN p.id IS NULL THEN 'left_only' ELSE 'both' END AS merge_patient
FROM observations o
LEFT JOIN encounters e ON e.id = o.encounter
LEFT JOIN patients p ON p.id = o.patient
