WITH islands AS (
    SELECT transaction_id, snapshot_id, next_id, quantity, price_per_unit,
           coalesce(is_returned, false) AS returned,
           place - row_number() OVER (
               PARTITION BY transaction_id, quantity, price_per_unit, returned ORDER BY place
           ) AS island
    FROM ({{last_sent}})
    JOIN ({{snapshot_sequence}}) USING (snapshot_id)
)
SELECT transaction_id,
       row_number() OVER (PARTITION BY transaction_id ORDER BY min(snapshot_id))::INT AS version,
       min(snapshot_id) AS from_snapshot_id,
       last(next_id ORDER BY snapshot_id) AS to_snapshot_id,
       quantity, price_per_unit, returned AS is_returned
FROM islands
GROUP BY transaction_id, quantity, price_per_unit, returned, island
