SELECT *, is_whole AND (date_text IS NULL OR observed_at IS NOT NULL) AS is_accepted
FROM (
    SELECT file_id, line_no, is_whole, field['DATE'] AS date_text,
           {{instant date_text}} AS observed_at,
           field['PATIENT'] AS patient, field['ENCOUNTER'] AS encounter,
           field['CATEGORY'] AS category, field['CODE'] AS code,
           field['DESCRIPTION'] AS description, field['VALUE'] AS value_text,
           field['UNITS'] AS units, field['TYPE'] AS value_type
    FROM ({{csv_records observations_csv}})
)
