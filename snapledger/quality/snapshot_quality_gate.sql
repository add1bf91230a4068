WITH snapshots AS (
    SELECT snapshot_id,
           coalesce(announced, false) AS announced,
           coalesce(record_count, 0) AS record_count,
           coalesce(null_transaction_ids, 0) AS null_transaction_ids
    FROM ({{null_key_count}})
    FULL JOIN (SELECT DISTINCT snapshot_id, true AS announced FROM snapshot_manifests)
    USING (snapshot_id)
)
SELECT *,
       record_count / nullif(lag(record_count) OVER (ORDER BY snapshot_id), 0) AS volume_ratio,
       CASE WHEN NOT announced THEN 'unfinished'
            WHEN record_count = 0 THEN 'fail'
            WHEN null_transaction_ids > 0 THEN 'warn'
            ELSE 'pass' END AS verdict
FROM snapshots
