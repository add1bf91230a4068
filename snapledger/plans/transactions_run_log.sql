WITH wire AS (SELECT *, transaction_id IS NULL AS null_key FROM ({{delivered_records}})),
contents AS (
    SELECT snapshot_id,
           count(*) FILTER (NOT malformed) AS record_count,
           count(*) FILTER (NOT malformed AND null_key) AS null_transaction_ids,
           CASE WHEN bool_or(malformed) THEN 'malformed'
                WHEN NOT bool_and(valid) THEN 'invalid_record'
                WHEN count(*) > count(DISTINCT transaction_id) THEN 'repeated_key'
                ELSE 'published' END AS finding
    FROM ({{stored_form}})
    GROUP BY snapshot_id
),
fetches AS (
    SELECT snapshot_id, count(*) AS requests, count(*) FILTER (NOT delivered) AS failed_requests
    FROM ({{last_attempts}})
    GROUP BY snapshot_id
)
SELECT snapshot_id,
       CASE WHEN failed_requests > 0 THEN 'fetch_failed'
            ELSE coalesce(finding, 'empty') END AS outcome,
       requests,
       failed_requests,
       coalesce(record_count, 0) AS record_count,
       coalesce(null_transaction_ids, 0) AS null_transaction_ids,
       max(CASE WHEN outcome = 'published' THEN snapshot_id END) OVER (ORDER BY snapshot_id)
       AS live_snapshot_id
FROM fetches
LEFT JOIN contents USING (snapshot_id)
