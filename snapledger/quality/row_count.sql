SELECT stage, snapshot_id, count(*) AS record_count
FROM (
    SELECT 'fetched' AS stage, snapshot_id FROM ({{delivered_records}}) WHERE NOT malformed
    UNION ALL
    SELECT 'parsed', snapshot_id FROM wire_transactions
    UNION ALL
    SELECT 'staged', snapshot_id FROM ({{csv_records}})
    UNION ALL
    SELECT 'stored', NULL FROM stored_transactions
)
GROUP BY stage, snapshot_id
