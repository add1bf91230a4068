WITH failures AS (
    SELECT *,
           epoch_us(fetched_at)
           - epoch_us(lag(fetched_at) OVER (PARTITION BY snapshot_id ORDER BY fetched_at))
           >= 600 * 1000 * 1000 AS after_gap
    FROM (SELECT DISTINCT * FROM feed_responses WHERE status IS NULL OR status >= 400)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY snapshot_id ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT snapshot_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS failed_attempts,
       count(*) - count(status) AS transport_errors
FROM numbered
GROUP BY snapshot_id, outage
