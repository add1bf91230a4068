WITH pages AS (SELECT DISTINCT * FROM feed_responses WHERE status < 400)
SELECT * EXCLUDE (snapshot_id, record) FROM ({{json_records}})
