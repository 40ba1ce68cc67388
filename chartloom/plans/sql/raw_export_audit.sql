WITH people AS (
    SELECT field['Id'] AS id, field['BIRTHDATE'] AS born, field['DEATHDATE'] AS died
    FROM ({{csv_records patients_csv}})
),
lives AS (
    SELECT id, {{date born}} AS birthdate, {{date died}} AS deathdate
    FROM people
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
visits AS (
    SELECT field['PATIENT'] AS id, field['START'] AS started FROM ({{csv_records encounters_csv}})
),
lived AS (
    SELECT {{instant started}} AT TIME ZONE 'UTC' AS start_at, birthdate, deathdate
    FROM visits LEFT JOIN lives USING (id)
),
findings AS (
    SELECT 'missing' AS check_name, table_name, column_name, n_records,
           n_records - n_filled AS n_found
    FROM (
        {{inferred_types patients_csv}}
        UNION ALL {{inferred_types encounters_csv}}
        UNION ALL {{inferred_types observations_csv}}
    )
    UNION ALL
    SELECT 'duplicate_id', 'patients_csv', 'Id', count(*), count(*) - count(DISTINCT [id])
    FROM people
    UNION ALL
    SELECT 'non_numeric', 'observations_csv', 'VALUE', count(*),
           count(value_text) - count({{number value_text}})
    FROM ({{exported_observations}})
    UNION ALL
    SELECT unnest(['before_birth', 'after_death', 'after_death_day']), 'encounters_csv', 'START',
           count(*), unnest([
               count(*) FILTER (WHERE start_at < birthdate),
               count(*) FILTER (WHERE start_at > deathdate),
               count(*) FILTER (WHERE CAST(start_at AS DATE) > deathdate)
           ])
    FROM lived
)
SELECT * EXCLUDE (hundredths, twice_rest),
       (hundredths + CASE
           WHEN twice_rest > n_records THEN 1 WHEN twice_rest = n_records THEN hundredths % 2 ELSE 0
       END) / 100 AS found_pct
FROM (
    SELECT *, 10000 * n_found // n_records AS hundredths,
           2 * (10000 * n_found % n_records) AS twice_rest
    FROM findings
)
