SELECT code, description, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, code, description) AS rank_no
FROM observations
WHERE code IS NOT NULL AND description IS NOT NULL
GROUP BY code, description
