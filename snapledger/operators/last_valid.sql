-- The last valid record of each snapshot and key, in stored form.
SELECT *
FROM ({{checked_records}})
WHERE valid
QUALIFY record_id = max(record_id) OVER (PARTITION BY snapshot_id, transaction_id)
