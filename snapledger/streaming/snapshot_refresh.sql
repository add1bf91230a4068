WITH checked AS (
    SELECT * FROM ({{checked_records}})
    WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_manifests)
)
SELECT * EXCLUDE (record_id, valid)
FROM checked
WHERE snapshot_id = (SELECT max(snapshot_id) FROM ({{sound_snapshots}}))
