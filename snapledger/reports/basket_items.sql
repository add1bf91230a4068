-- Each product once for each user and day on which it was bought.
SELECT DISTINCT user_id, transaction_date, product_id
FROM stored_transactions
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND product_id <> ''
