SELECT DISTINCT * FROM ({{judged observation_feed}}) WHERE side IS NOT NULL
