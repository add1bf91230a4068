WITH answers AS (SELECT DISTINCT * FROM feed_responses),
pages AS (SELECT * FROM answers WHERE status < 400)
SELECT snapshot_id,
       count(*) FILTER (coalesce(pos, 0) = 0) AS attempts,
       count(*) FILTER (status IS NULL OR status >= 400) AS failed_attempts,
       count(*) FILTER (malformed) AS malformed_bodies,
       count(*) FILTER (NOT malformed) AS record_count,
       count(*) FILTER (NOT malformed AND transaction_id IS NULL) AS null_transaction_ids,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM answers
LEFT JOIN ({{json_records}}) USING (snapshot_id, request_id, attempt)
GROUP BY snapshot_id
