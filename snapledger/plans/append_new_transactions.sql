SELECT * EXCLUDE (snapshot_id, record_id, valid)
FROM ({{checked_records}})
WHERE valid AND transaction_id NOT IN (SELECT transaction_id FROM stored_transactions)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_id, record_id) = 1
