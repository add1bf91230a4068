WITH checked AS ({{checked_records}}),
snapshots AS (
    SELECT snapshot_id,
           lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id,
           lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
    FROM ({{sound_snapshots}})
    WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_manifests)
),
sales AS (
    SELECT *, CASE WHEN is_returned THEN 0 ELSE total_price END AS net
    FROM checked
    JOIN snapshots USING (snapshot_id)
),
older AS (SELECT * REPLACE (next_id AS snapshot_id) FROM sales WHERE next_id IS NOT NULL),
newer AS (SELECT * FROM sales WHERE previous_id IS NOT NULL),
moves AS (
    SELECT snapshot_id,
           transaction_date,
           sum(older.net) AS opening,
           sum(newer.net) FILTER (older.net IS NULL) AS added,
           sum(-older.net) FILTER (newer.net IS NULL) AS removed,
           sum(newer.net - older.net) FILTER (newer.is_returned <> older.is_returned) AS returns,
           sum(newer.net - older.net) FILTER (newer.is_returned = older.is_returned) AS corrections,
           sum(newer.net) AS closing
    FROM older
    FULL JOIN newer USING (snapshot_id, transaction_id, transaction_date)
    GROUP BY ALL
)
SELECT snapshot_id,
       transaction_date,
       coalesce(COLUMNS(* EXCLUDE (snapshot_id, transaction_date)), 0)::DECIMAL(20, 2)
FROM moves
