SELECT column_name, entry_text,
       row_number() OVER (
           PARTITION BY column_name ORDER BY first_batch NULLS FIRST, entry_text
       ) - 1 AS entry_no,
       first_batch
FROM (
    SELECT column_name, entry_text,
           CASE WHEN count(batch_no) = count(*) THEN min(batch_no) END AS first_batch
    FROM ({{encoded_cells observations}} UNION ALL BY NAME {{encoded_cells observation_feed}})
    GROUP BY column_name, entry_text
)
