WITH RECURSIVE documents AS (
    SELECT id, kind, number
    FROM patients UNPIVOT (number FOR kind IN (ssn, drivers, passport))
    WHERE trim(number, ' ') <> ''
),
reachable (id, other) AS (
    SELECT id, id FROM patients
    UNION
    SELECT r.id, b.id
    FROM reachable r
    JOIN documents a ON a.id = r.other
    JOIN documents b ON b.kind = a.kind AND b.number = a.number
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
