WITH judged AS ({{judged observations}})
SELECT bad.*, earlier.observed_at AS previous_at, earlier.value_num AS previous_value
FROM (SELECT * FROM judged WHERE side IS NOT NULL) bad
LEFT JOIN LATERAL (
    SELECT observed_at, value_num
    FROM judged good
    WHERE good.side IS NULL AND good.patient = bad.patient AND good.code = bad.code
      AND good.observed_at < bad.observed_at
    ORDER BY observed_at DESC, value_num DESC
    LIMIT 1
) earlier ON true
