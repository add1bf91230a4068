WITH snapshots AS ({{snapshot_sequence}}),
first_seen AS (
    SELECT trim(transaction_id, ' ') AS key, snapshot_id, {{real_day}} AS day
    FROM wire_transactions
    WHERE key <> ''
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY snapshot_id, record_id) = 1
)
SELECT key AS transaction_id, own.snapshot_id, day AS transaction_date,
       (own.fetch_day - day)::INT AS delay_days
FROM first_seen
JOIN snapshots AS own USING (snapshot_id)
JOIN snapshots AS earlier ON earlier.snapshot_id = own.previous_id
WHERE day < earlier.fetch_day
