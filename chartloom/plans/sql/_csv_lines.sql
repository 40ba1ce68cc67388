SELECT array_to_string(
           [CASE
                WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                ELSE coalesce(field, '')
            END FOR field IN fields],
           ','
       ) AS record_text
FROM (SELECT list_value(*COLUMNS(*)) AS fields FROM (SELECT COLUMNS(*)::VARCHAR FROM $input))
