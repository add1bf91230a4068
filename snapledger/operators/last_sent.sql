-- The last record of each snapshot and non-empty key, with the key trimmed.
SELECT * REPLACE (trim(transaction_id, ' ') AS transaction_id)
FROM wire_transactions
WHERE trim(transaction_id, ' ') <> ''
QUALIFY record_id = max(record_id) OVER (PARTITION BY snapshot_id, trim(transaction_id, ' '))
