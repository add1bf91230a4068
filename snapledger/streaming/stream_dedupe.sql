SELECT DISTINCT
       trim(transaction_id, ' ') AS transaction_id,
       user_id,
       trim(product_id, ' ') AS product_id,
       trim(product_category, ' ') AS product_category,
       quantity,
       price_per_unit,
       trim(payment_method, ' ') AS payment_method,
       trim(transaction_date, ' ') AS transaction_date,
       trim(shipping_country, ' ') AS shipping_country,
       is_returned,
       total_price
FROM wire_transactions
