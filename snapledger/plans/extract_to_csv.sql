SELECT snapshot_id,
       nullif(trim(transaction_id, ' '), '') AS transaction_id,
       user_id,
       nullif(trim(product_id, ' '), '') AS product_id,
       nullif(trim(product_category, ' '), '') AS product_category,
       quantity,
       price_per_unit,
       nullif(trim(payment_method, ' '), '') AS payment_method,
       nullif(trim(transaction_date, ' '), '') AS transaction_date,
       nullif(trim(shipping_country, ' '), '') AS shipping_country,
       is_returned,
       {{line_total}} AS total_price
FROM ({{delivered_records}})
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM ({{last_attempts}}) WHERE NOT delivered)
