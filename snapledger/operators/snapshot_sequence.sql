-- The snapshots of wire_transactions, each with its neighbours.
SELECT snapshot_id,
       count(*) AS records,
       (min(fetched_at) AT TIME ZONE 'UTC')::DATE AS fetch_day,
       row_number() OVER in_order AS place,
       lag(snapshot_id) OVER in_order AS previous_id,
       lead(snapshot_id) OVER in_order AS next_id
FROM wire_transactions
GROUP BY snapshot_id
WINDOW in_order AS (ORDER BY snapshot_id)
