WITH lines AS ({{split_lines $input}}),
names AS (
    SELECT file_id, len(fields) AS n_names, unnest(fields) AS name,
           generate_subscripts(fields, 1) AS place
    FROM lines
    WHERE is_header
)
SELECT file_id, line_no, len(fields) = n_names AS is_whole, name, fields[place] AS cell
FROM lines JOIN names USING (file_id)
WHERE NOT is_header AND line_text <> ''
