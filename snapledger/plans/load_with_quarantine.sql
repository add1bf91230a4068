WITH taken AS (
    SELECT CASE WHEN record_id = max(record_id) OVER (PARTITION BY snapshot_id, transaction_id)
                THEN 'loaded' ELSE 'superseded' END AS disposition,
           * EXCLUDE (valid)
    FROM ({{checked_records}})
    WHERE valid
)
SELECT * REPLACE (coalesce(disposition, 'invalid') AS disposition)
FROM (SELECT record_id, snapshot_id FROM wire_transactions)
LEFT JOIN taken USING (record_id, snapshot_id)
