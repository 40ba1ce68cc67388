CASE WHEN regexp_full_match($input, '[+-]?[0-9]+([.]0*)?') THEN TRY_CAST($input AS BIGINT) END
