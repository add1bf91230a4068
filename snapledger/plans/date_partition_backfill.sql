WITH kept AS (
    SELECT *
    FROM ({{checked_records}})
    WHERE valid AND snapshot_id IN (SELECT snapshot_id FROM snapshot_manifests)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY snapshot_id, transaction_id)
),
final AS (
    SELECT transaction_date, snapshot_id AS source_snapshot_id, total_price
    FROM kept
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY transaction_date)
    UNION ALL
    SELECT transaction_date, NULL, total_price
    FROM stored_transactions
    ANTI JOIN kept USING (transaction_date)
)
SELECT transaction_date, source_snapshot_id, count(*) AS record_count,
       coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total
FROM final
GROUP BY transaction_date, source_snapshot_id
