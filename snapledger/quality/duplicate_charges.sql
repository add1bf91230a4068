SELECT transaction_id,
       min(transaction_id) OVER purchase AS original_id,
       count(*) OVER purchase AS group_size,
       user_id, total_price
FROM stored_transactions
WHERE user_id IS NOT NULL AND product_id <> '' AND transaction_date IS NOT NULL
  AND quantity IS NOT NULL AND total_price IS NOT NULL AND payment_method IS NOT NULL
WINDOW purchase AS (
    PARTITION BY user_id, product_id, transaction_date, quantity, total_price, payment_method
)
QUALIFY transaction_id <> original_id
