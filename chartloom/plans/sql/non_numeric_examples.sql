SELECT file_id, line_no, description, value_text
FROM ({{exported_observations}})
WHERE value_text IS NOT NULL AND {{number value_text}} IS NULL
ORDER BY file_id, line_no
LIMIT 10
