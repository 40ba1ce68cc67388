WITH groups AS ({{patient_groups}}),
members AS (
    SELECT group_id, id AS member, p.* EXCLUDE (id) FROM patients p JOIN groups USING (id)
),
people AS (
    SELECT group_id AS id,
           arg_min(COLUMNS(* EXCLUDE (group_id, member)), member),
           count(*) AS n_ids,
           greatest(count(DISTINCT birthdate), count(DISTINCT deathdate),
                    count(DISTINCT ethnicity), count(DISTINCT gender)) > 1 AS needs_review
    FROM members
    GROUP BY group_id
)
SELECT *,
       (SELECT count(*) FROM encounters e JOIN groups g ON g.id = e.patient
        WHERE g.group_id = people.id) AS n_encounters,
       (SELECT count(*) FROM observations o JOIN groups g ON g.id = o.patient
        WHERE g.group_id = people.id) AS n_observations
FROM people
