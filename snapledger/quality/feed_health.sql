WITH attempts AS (
    SELECT *,
           status IS NULL OR status >= 400 AS failed,
           attempt = max(attempt) OVER request AS is_last,
           bool_or(status IS NULL OR status >= 400) OVER request AS ever_failed
    FROM (SELECT DISTINCT * FROM feed_responses)
    WINDOW request AS (PARTITION BY snapshot_id, request_id)
)
SELECT snapshot_id,
       count(DISTINCT request_id) AS requests,
       count(*) AS attempts,
       count(*) - count(status) AS transport_errors,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status >= 500) AS server_errors,
       count(*) FILTER (is_last AND NOT failed AND ever_failed) AS recovered_requests,
       count(*) FILTER (is_last AND failed) AS lost_requests,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at
FROM attempts
GROUP BY snapshot_id
