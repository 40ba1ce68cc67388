WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded
),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
  FROM placed
  QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL
),
links AS (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reached (doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other) AS component_id,
  doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
