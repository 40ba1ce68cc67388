SELECT * EXCLUDE (file_id, line_no, is_whole, date_text, is_accepted)
FROM ({{exported_observations}})
WHERE is_accepted
