WITH widths AS (
    SELECT file_id, line_no,
           len(fields) > max(len(fields)) FILTER (WHERE is_header) OVER (PARTITION BY file_id)
               AS is_long
    FROM ({{split_lines observations_csv}})
),
parts AS (
    SELECT *, regexp_extract(
        date_text, '^(.{10})(?:[T ](.{8})(?:[.]([0-9]{1,9}))?(Z|[+-].{5})?)?$',
        ['day', 'time', 'fraction', 'zone']
    ) AS part
    FROM ({{exported_observations}}) JOIN widths USING (file_id, line_no)
    WHERE NOT is_accepted
),
reread AS (
    SELECT *, {{instant whole_seconds}}
        + to_microseconds(CAST(rpad(coalesce(part.fraction, ''), 6, '0') AS BIGINT)) AS lenient_at
    FROM (
        SELECT *, concat(part.day, 'T', coalesce(nullif(part.time, ''), '00:00:00'), part.zone)
            AS whole_seconds
        FROM parts
    )
),
judged AS (
    SELECT *, CASE
        WHEN is_long THEN 'too_many_fields'
        WHEN date_text IS NOT NULL AND lenient_at IS NULL THEN 'bad_time'
        ELSE 'recovered'
    END AS outcome
    FROM reread
)
SELECT file_id, line_no, outcome, lenient_at AS observed_at, patient, encounter, category, code,
       description, value_text, units, value_type
FROM judged
WHERE outcome = 'recovered'
UNION ALL BY NAME
SELECT file_id, line_no, outcome FROM judged WHERE outcome <> 'recovered'
