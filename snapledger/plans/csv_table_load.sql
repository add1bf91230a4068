WITH checked AS ({{checked_text}})
SELECT * EXCLUDE (file_id, record_no, valid)
FROM checked
WHERE snapshot_id = (SELECT max(snapshot_id) FROM ({{sound_snapshots}}))
