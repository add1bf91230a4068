-- The staged records in stored types, and whether each is valid.
SELECT * EXCLUDE (complete),
       complete AND coalesce(length(transaction_id) <= 20, false) AND length(product_id) <= 20
       AND length(product_category) <= 100 AND length(payment_method) <= 50
       AND length(shipping_country) <= 50 AND user_id IS NOT NULL AND quantity IS NOT NULL
       AND transaction_date IS NOT NULL AND price_per_unit IS NOT NULL
       AND total_price IS NOT NULL AS valid
FROM ({{typed_text}})
