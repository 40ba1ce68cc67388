SELECT file_id, line_no, line_text,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       [
           nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS fields
FROM $input
