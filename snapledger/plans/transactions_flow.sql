WITH wire AS ({{extract_to_csv}}),
checked AS ({{stored_form}})
SELECT * EXCLUDE (valid)
FROM checked
WHERE snapshot_id = (SELECT max(snapshot_id) FROM ({{sound_snapshots}}))
