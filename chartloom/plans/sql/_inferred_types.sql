SELECT '$input' AS table_name, name AS column_name,
       (SELECT count(*) FROM ({{csv_records $input}})) AS n_records, count(cell) AS n_filled,
       CASE count(cell)
           WHEN 0 THEN 'text'
           WHEN count(*) FILTER (WHERE regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
           WHEN count(*) FILTER (
               WHERE regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           ) THEN 'number'
           WHEN count({{date cell}}) THEN 'date'
           WHEN count({{date cell}}) + count({{instant cell}}) THEN 'timestamp'
           ELSE 'text'
       END AS inferred_type
FROM ({{csv_cells $input}})
GROUP BY name
