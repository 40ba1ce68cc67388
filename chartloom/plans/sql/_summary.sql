WITH visits AS (
    SELECT avg(n_encounters) AS mean, quantile_cont(n_encounters, 0.5) AS median
    FROM ({{encounter_counts encounters}})
),
systolic AS (
    SELECT CAST(coalesce(max(n_numeric), 0) AS DOUBLE) AS "count", max(value_mean) AS mean,
           max(value_stddev) AS stddev, max(min_value) AS "min", max(q1) AS q1,
           max(median_value) AS median, max(q3) AS q3, max(max_value) AS "max",
           CAST((SELECT count(*) FROM ({{cohort observations}})) AS DOUBLE) AS cohort
    FROM ({{distributions}})
    WHERE code = '8480-6'
)
SELECT 'demographics' AS topic, ethnicity AS item, gender AS detail,
       CAST(n_patients AS DOUBLE) AS amount
FROM ({{demographics}})
UNION ALL
SELECT 'top_codes', code, description, n_rows FROM ({{ranked_codes}}) WHERE rank_no <= 10
UNION ALL
SELECT 'encounters', item, '', amount
FROM visits UNPIVOT INCLUDE NULLS (amount FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'systolic', item, '', amount
FROM systolic UNPIVOT INCLUDE NULLS (amount FOR item IN (COLUMNS(*)))
