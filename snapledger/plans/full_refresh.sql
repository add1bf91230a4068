WITH checked AS ({{checked_records}}),
loads AS (
    SELECT snapshot_id,
           snapshot_id IN ({{sound_snapshots}}) AS published
    FROM (SELECT DISTINCT snapshot_id FROM snapshot_manifests)
),
states AS (
    SELECT *,
           max(CASE WHEN published THEN snapshot_id END) OVER (ORDER BY snapshot_id)
           AS live_snapshot_id
    FROM loads
),
contents AS (
    SELECT snapshot_id AS held, count(*) AS table_rows, sum(total_price) AS total
    FROM checked
    GROUP BY snapshot_id
    UNION ALL
    SELECT NULL, count(*), sum(total_price) FROM stored_transactions
)
SELECT states.*, table_rows, coalesce(total, 0)::DECIMAL(20, 2) AS table_total
FROM states
JOIN contents ON held IS NOT DISTINCT FROM live_snapshot_id
