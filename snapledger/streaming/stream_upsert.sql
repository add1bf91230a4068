SELECT * EXCLUDE (snapshot_id, record_id, valid), snapshot_id, record_id
FROM ({{checked_records}})
WHERE valid
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_id DESC, record_id DESC) = 1
