SELECT *, CAST(NULL AS INT) AS batch_no FROM observations
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM observation_feed
