CASE
    WHEN regexp_full_match(trim($input, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(trim($input, ' ') AS DOUBLE))
    THEN TRY_CAST(trim($input, ' ') AS DOUBLE)
END
