WITH patients AS (
    SELECT field['Id'] AS id, field['ETHNICITY'] AS ethnicity, field['GENDER'] AS gender
    FROM ({{csv_records patients_csv}})
),
encounters AS (
    SELECT field['Id'] AS id, field['PATIENT'] AS patient FROM ({{csv_records encounters_csv}})
),
observations AS ({{exported_observations}})
SELECT * FROM ({{summary}})
