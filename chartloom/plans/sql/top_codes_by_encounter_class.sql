SELECT encounterclass,
       CAST(row_number() OVER (
           PARTITION BY encounterclass ORDER BY count(*) DESC, o.code, o.description
       ) AS INT) AS rank_no,
       o.code, o.description, count(*) AS n_rows
FROM observations o JOIN encounters e ON e.id = o.encounter
WHERE encounterclass IS NOT NULL AND o.code IS NOT NULL AND o.description IS NOT NULL
GROUP BY encounterclass, o.code, o.description
QUALIFY rank_no <= 10
