WITH wire AS (SELECT * FROM wire_transactions),
runs AS (
    SELECT announced_at, notices.snapshot_id,
           coalesce(bool_and(valid) AND count(*) = count(DISTINCT transaction_id), false)
           AS published,
           {'id': notices.snapshot_id, 'since': announced_at, 'size': count(*),
            'total': sum(total_price)} AS contents
    FROM (SELECT DISTINCT announced_at, snapshot_id FROM snapshot_manifests) AS notices
    LEFT JOIN ({{stored_form}}) AS checked
        ON checked.snapshot_id = notices.snapshot_id AND fetched_at <= announced_at
    GROUP BY announced_at, notices.snapshot_id
),
states AS (
    SELECT *,
           last_value(CASE WHEN published THEN contents END IGNORE NULLS)
           OVER (ORDER BY announced_at, snapshot_id) AS live
    FROM runs
)
SELECT announced_at, snapshot_id, published,
       live.id AS live_snapshot_id,
       live.since AS loaded_at,
       coalesce(live.size, 0) AS table_rows,
       coalesce(live.total, 0)::DECIMAL(20, 2) AS table_total
FROM states
