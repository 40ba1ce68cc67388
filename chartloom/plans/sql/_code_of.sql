CASE WHEN $input IS NOT NULL THEN dense_rank() OVER (ORDER BY $input NULLS LAST) - 1 END
