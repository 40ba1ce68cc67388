WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
    string_split(coalesce(text, ''), chr(10)) AS lines
  FROM documents
),
placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM texts
),
ngrams AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY doc_id, n ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS ngram
  FROM (SELECT *, unnest([3, 5, 6, 7, 8, 9, 10]) AS n FROM placed)
),
marked AS (
  SELECT *, place + n - 1 <= n_words
    AND if(n = 3, count(*) OVER same > 1, place > min(place) OVER same) AS starts_repeat
  FROM ngrams
  WINDOW same AS (PARTITION BY doc_id, n, ngram)
),
covered AS (
  SELECT doc_id, n, word FROM marked
  QUALIFY bool_or(starts_repeat) OVER (PARTITION BY doc_id, n ORDER BY place ROWS n - 1 PRECEDING)
),
repeats AS (
  SELECT doc_id, map(list(n), list(n_chars)) AS chars, sum(n_covered) FILTER (n = 3) AS n_repeat_words
  FROM (SELECT doc_id, n, count(*) AS n_covered, sum(length(word)) AS n_chars FROM covered GROUP BY ALL)
  GROUP BY doc_id
),
repeated_lines AS (
  SELECT doc_id, sum(n_later) AS n_dup_lines, sum(n_later * n_chars) AS line_chars
  FROM (
    SELECT doc_id, line, count(*) - 1 AS n_later,
      length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS n_chars
    FROM (SELECT doc_id, unnest(lines) AS line FROM texts)
    GROUP BY doc_id, line
  )
  WHERE n_chars > 0
  GROUP BY doc_id
),
measured AS (
  SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_dup_lines, 0)::BIGINT AS n_dup_lines,
    coalesce(n_repeat_words, 0)::BIGINT AS n_repeat_words,
    coalesce(line_chars / word_chars, 0) AS line_coverage,
    coalesce(chars[5] / word_chars, 0) AS ngram_coverage_5,
    coalesce(chars[6] / word_chars, 0) AS ngram_coverage_6,
    coalesce(chars[7] / word_chars, 0) AS ngram_coverage_7,
    coalesce(chars[8] / word_chars, 0) AS ngram_coverage_8,
    coalesce(chars[9] / word_chars, 0) AS ngram_coverage_9,
    coalesce(chars[10] / word_chars, 0) AS ngram_coverage_10
  FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN repeated_lines USING (doc_id)
),
judged AS (
  SELECT *, CASE
    WHEN n_words < 50 THEN 'n_words'
    WHEN 100 * n_repeat_words > 50 * n_words THEN 'n_repeat_words'
    WHEN line_coverage > 0.2 THEN 'line_coverage'
    WHEN ngram_coverage_5 > 0.15 THEN 'ngram_coverage_5'
    WHEN ngram_coverage_6 > 0.14 THEN 'ngram_coverage_6'
    WHEN ngram_coverage_7 > 0.13 THEN 'ngram_coverage_7'
    WHEN ngram_coverage_8 > 0.12 THEN 'ngram_coverage_8'
    WHEN ngram_coverage_9 > 0.11 THEN 'ngram_coverage_9'
    WHEN ngram_coverage_10 > 0.10 THEN 'ngram_coverage_10'
  END AS failed_rule
  FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
  failed_rule IS NULL AS kept, failed_rule, line_coverage, COLUMNS('ngram_coverage_.*')
FROM judged
