WITH pooled AS (
    SELECT *, 1 - stored AS exported, {{number value_text}} AS value_num
    FROM (
        SELECT code, value_text, 1 AS stored FROM observations
        UNION ALL
        SELECT code, value_text, 0 FROM ({{accepted_observations}})
    )
    WHERE code IS NOT NULL
),
number_gaps AS (
    SELECT code, abs(
        sum(stored) OVER upto / nullif(sum(stored) OVER whole, 0)
        - sum(exported) OVER upto / nullif(sum(exported) OVER whole, 0)
    ) AS gap
    FROM pooled
    WHERE value_num IS NOT NULL
    WINDOW whole AS (PARTITION BY code), upto AS (PARTITION BY code ORDER BY value_num)
),
answer_gaps AS (
    SELECT code, abs(
        sum(stored) / nullif(sum(sum(stored)) OVER whole, 0)
        - sum(exported) / nullif(sum(sum(exported)) OVER whole, 0)
    ) AS gap
    FROM pooled
    WHERE value_num IS NULL AND value_text IS NOT NULL
    GROUP BY code, value_text
    WINDOW whole AS (PARTITION BY code)
)
SELECT code, CAST(sum(stored) AS BIGINT) AS n_stored, CAST(sum(exported) AS BIGINT) AS n_export,
       avg(value_num) FILTER (WHERE stored = 1) AS mean_stored,
       avg(value_num) FILTER (WHERE stored = 0) AS mean_export,
       (SELECT max(gap) FROM number_gaps g WHERE g.code = pooled.code) AS number_distance,
       (SELECT sum(gap) / 2 FROM answer_gaps g WHERE g.code = pooled.code) AS answer_distance
FROM pooled
GROUP BY code
