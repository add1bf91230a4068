SELECT snapshot_id,
       count(*) AS record_count,
       count(*) - count(transaction_id) AS null_transaction_ids,
       count(*) FILTER (trim(transaction_id, ' ') = '') AS blank_transaction_ids
FROM wire_transactions
GROUP BY snapshot_id
