SELECT id, n_right, count(encounter) AS n_left, count(encounter) * (n_right - 1) AS extra_rows
FROM (SELECT id, count(*) AS n_right FROM encounter_revisions GROUP BY id HAVING count(*) > 1)
LEFT JOIN observations ON encounter = id
GROUP BY id, n_right
