SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
       count(*) AS record_count,
       count(*) - count(transaction_id) AS null_transaction_ids,
       count(*) FILTER (
           user_id IS NULL OR quantity IS NULL OR price_per_unit IS NULL OR transaction_date IS NULL
       ) AS incomplete_records,
       CASE WHEN null_transaction_ids > 0 THEN 'warn' ELSE 'pass' END AS verdict
FROM wire_transactions
GROUP BY window_start
