SELECT transaction_id,
       snapshot_id,
       record_id,
       count(CASE WHEN NOT valid THEN 1 END) OVER same_key AS refusals,
       max(CASE WHEN valid THEN snapshot_id END) OVER same_key AS last_valid_snapshot_id,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions)
            THEN 'stale' ELSE 'never_loaded' END AS state
FROM ({{checked_records}})
WHERE transaction_id <> ''
WINDOW same_key AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (same_key ORDER BY snapshot_id DESC, record_id DESC) = 1
    AND last_valid_snapshot_id IS DISTINCT FROM snapshot_id
