CASE
    WHEN regexp_full_match($input, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND $input NOT LIKE '0000%'
    THEN TRY_CAST($input AS DATE)
END
