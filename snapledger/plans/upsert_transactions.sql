WITH newest AS (SELECT * EXCLUDE (snapshot_id, record_id) FROM ({{stream_upsert}})),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM stored_transactions)
SELECT *,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions)
            THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged'
FROM stored_transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM changed)
