WITH spelled_patients AS (
    SELECT * REPLACE ({{plain_numeral lat}} AS lat, {{plain_numeral lon}} AS lon) FROM patients
),
spelled_encounters AS (
    SELECT * REPLACE ({{instant_text start_at}} AS start_at, {{instant_text stop_at}} AS stop_at)
    FROM encounters
),
spelled_observations AS (
    SELECT * REPLACE ({{instant_text observed_at}} AS observed_at) FROM observations
)
SELECT 'patients' AS table_name, * FROM ({{csv_lines spelled_patients}})
UNION ALL
SELECT 'encounters', * FROM ({{csv_lines spelled_encounters}})
UNION ALL
SELECT 'observations', * FROM ({{csv_lines spelled_observations}})
