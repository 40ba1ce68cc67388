SELECT file_id, line_no, is_whole, map(list(name), list(cell)) AS field
FROM ({{csv_cells $input}})
GROUP BY file_id, line_no, is_whole
