SELECT file_id, count(*) FILTER (WHERE is_accepted) AS n_accepted,
       count(*) FILTER (WHERE NOT is_accepted) AS n_rejected,
       count(*) FILTER (WHERE is_accepted AND value_text IS NULL) AS n_no_value,
       min(observed_at) FILTER (WHERE is_accepted) AS first_at,
       max(observed_at) FILTER (WHERE is_accepted) AS last_at
FROM ({{exported_observations}})
GROUP BY file_id
