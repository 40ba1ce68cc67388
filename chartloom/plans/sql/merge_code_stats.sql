WITH everything AS (
    SELECT code, value_text FROM observations
    UNION ALL
    SELECT code, value_text FROM observation_feed
)
{{code_stats everything}}
