WITH latest AS ({{latest_revisions}}),
unchanged AS (
    SELECT * EXCLUDE (revision_id, exported_at) FROM latest INTERSECT SELECT * FROM encounters
)
SELECT * EXCLUDE (revision_id, exported_at), revision_id,
       CASE
           WHEN id NOT IN (SELECT id FROM encounters) THEN 'inserted'
           WHEN id IN (SELECT id FROM unchanged) THEN 'kept'
           ELSE 'updated'
       END AS row_status
FROM latest
UNION ALL
SELECT *, NULL, 'kept' FROM encounters WHERE id NOT IN (SELECT id FROM latest)
