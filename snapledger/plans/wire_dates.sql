SELECT record_id, transaction_date AS date_text, {{real_day}} AS transaction_date
FROM wire_transactions
