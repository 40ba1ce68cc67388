WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
),
starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, array_to_string(tail[:size], ' ') AS phrase
        FROM (
            SELECT lang, tail, unnest(range(1, len(tail) + 1)) AS size
            FROM (SELECT lang, words[place:place + 4] AS tail FROM starts)
        )
    )
    GROUP BY lang, phrase
    HAVING count(*) >= 100
),
candidates AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM frequent shorter
    WHERE NOT EXISTS (
        SELECT 1
        FROM frequent longer
        WHERE longer.lang = shorter.lang
          AND longer.f >= shorter.f
          AND longer.phrase <> shorter.phrase
          AND contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' ')
    )
),
weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM candidates c
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
