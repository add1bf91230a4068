WITH sales AS (
    SELECT *, min(snapshot_id) OVER (PARTITION BY transaction_id) AS first_snapshot_id
    FROM ({{last_valid}})
    JOIN (SELECT record_id, fetched_at FROM wire_transactions) USING (record_id)
),
first_returned AS (
    SELECT *
    FROM sales
    WHERE is_returned
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_id) = 1
),
weeks AS (
    SELECT floor(((fetched_at AT TIME ZONE 'UTC')::DATE - transaction_date) / 7)::INT AS weeks_after,
           count(*) AS returns
    FROM first_returned
    WHERE snapshot_id > first_snapshot_id
    GROUP BY ALL
)
SELECT *, sum(returns) OVER (ORDER BY weeks_after) / sum(returns) OVER () AS share_known
FROM weeks
