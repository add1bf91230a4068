-- The last attempt of each request.
SELECT *, coalesce(status < 400, false) AS delivered
FROM feed_responses
QUALIFY row_number() OVER (PARTITION BY snapshot_id, request_id ORDER BY attempt DESC) = 1
