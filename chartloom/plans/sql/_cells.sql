SELECT '$input' AS table_name, column_name, data_type, cell
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM $input)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
JOIN (
    SELECT column_name,
           CASE regexp_extract(column_type, '[A-Z]+')
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'INTEGER' THEN 'int'
               ELSE lower(regexp_extract(column_type, '[A-Z]+'))
           END AS data_type
    FROM (DESCRIBE $input)
) USING (column_name)
