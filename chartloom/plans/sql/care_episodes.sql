WITH visits AS (
    SELECT id, patient, start_at, greatest(start_at, stop_at) AS end_at, total_claim_cost
    FROM encounters
    WHERE patient IS NOT NULL AND start_at IS NOT NULL
),
marked AS (
    SELECT *, coalesce(start_at > max(end_at) OVER earlier, true) AS begins
    FROM visits
    WINDOW earlier AS (
        PARTITION BY patient ORDER BY start_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
episodes AS (
    SELECT patient, episode_no, min(start_at) AS episode_start, max(end_at) AS episode_end,
           count(*) AS n_encounters,
           CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(24, 2)) AS total_cost
    FROM (
        SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY patient ORDER BY start_at, id)
            AS episode_no
        FROM marked
    )
    GROUP BY patient, episode_no
)
SELECT *, CAST(
    lead({{day episode_start}}) OVER (PARTITION BY patient ORDER BY episode_no)
    - {{day episode_end}} AS INTEGER
) AS days_to_next
FROM episodes
