SELECT *,
       CASE WHEN record_count = 0 THEN 'fail'
            WHEN null_transaction_ids > 0 THEN 'warn'
            ELSE 'pass' END AS verdict
FROM (
    SELECT 'stored_transactions' AS table_name, count(*) AS record_count,
           count(*) - count(transaction_id) AS null_transaction_ids
    FROM stored_transactions
    UNION ALL
    SELECT 'wire_transactions', count(*), count(*) - count(transaction_id) FROM wire_transactions
)
