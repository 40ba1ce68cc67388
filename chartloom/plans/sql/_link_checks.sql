SELECT r.*, e.id IS NULL AS no_encounter, p.id IS NULL AS no_patient, birthdate, deathdate
FROM ({{readings $input}}) r
LEFT JOIN encounters e ON e.id = r.encounter
LEFT JOIN patients p ON p.id = r.patient
