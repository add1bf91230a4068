WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, transaction_id) AS copies
    FROM ({{checked_records}})
),
reasons AS (
    SELECT record_id,
           CASE WHEN held.transaction_id = '' THEN 'missing'
                WHEN length(held.transaction_id) > 20 THEN 'too_long'
                WHEN copies > 1 THEN 'repeated_key' END AS transaction_id,
           CASE WHEN held.user_id IS NULL THEN 'missing' END AS user_id,
           CASE WHEN length(held.product_id) > 20 THEN 'too_long' END AS product_id,
           CASE WHEN length(held.product_category) > 100 THEN 'too_long' END AS product_category,
           CASE WHEN held.quantity IS NULL THEN 'missing' END AS quantity,
           CASE WHEN sent.price_per_unit IS NULL THEN 'missing'
                WHEN held.price_per_unit IS NULL THEN 'out_of_range' END AS price_per_unit,
           CASE WHEN length(held.payment_method) > 50 THEN 'too_long' END AS payment_method,
           CASE WHEN coalesce(trim(sent.transaction_date, ' '), '') = '' THEN 'missing'
                WHEN held.transaction_date IS NULL THEN 'bad_date' END AS transaction_date,
           CASE WHEN length(held.shipping_country) > 50 THEN 'too_long' END AS shipping_country,
           CASE WHEN sent.price_per_unit * sent.quantity IS NOT NULL AND held.total_price IS NULL
                THEN 'out_of_range' END AS total_price
    FROM wire_transactions AS sent
    JOIN held USING (record_id)
)
SELECT record_id, column_name, snapshot_id, transaction_id, reason
FROM (UNPIVOT reasons ON COLUMNS(* EXCLUDE (record_id)) INTO NAME column_name VALUE reason)
JOIN wire_transactions USING (record_id)
