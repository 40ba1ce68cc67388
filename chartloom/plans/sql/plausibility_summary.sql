SELECT code, count(daily_mean) AS n_days,
       count(*) FILTER (WHERE daily_mean NOT BETWEEN signs.low AND signs.high) AS n_implausible,
       100 * n_implausible / nullif(n_days, 0) AS implausible_pct
FROM ({{vital_limits}}) signs LEFT JOIN ({{vital_days observations}}) USING (code)
WHERE signs.low IS NOT NULL
GROUP BY code
