CASE
    WHEN $input NOT LIKE '0000%' AND regexp_full_match(
        $input,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
        || '(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?'
    )
    THEN TRY_CAST(CASE WHEN length($input) = 19 THEN $input || 'Z' ELSE $input END AS TIMESTAMPTZ)
END
