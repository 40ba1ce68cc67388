WITH taken AS (SELECT * FROM ({{exported_observations}}) ORDER BY file_id, line_no LIMIT 1000000)
SELECT count(*) AS n_records, (SELECT count(*) FROM ({{cohort taken}})) AS cohort_size
FROM taken
