CASE WHEN $input >= birthdate THEN CAST(
    year($input) - year(birthdate)
    - CASE WHEN strftime($input, '%m%d') < strftime(birthdate, '%m%d') THEN 1 ELSE 0 END AS INT
) END
