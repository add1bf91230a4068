-- The rows of `wire` in stored form, and whether each is valid. Amounts pass through their text,
-- which is their shortest decimal.
SELECT *,
       length(transaction_id) BETWEEN 1 AND 20 AND length(product_id) <= 20
       AND length(product_category) <= 100 AND length(payment_method) <= 50
       AND length(shipping_country) <= 50 AND user_id IS NOT NULL AND quantity IS NOT NULL
       AND transaction_date IS NOT NULL AND price_per_unit IS NOT NULL
       AND total_price IS NOT NULL AS valid
FROM (
    SELECT * REPLACE (
        coalesce(trim(transaction_id, ' '), '') AS transaction_id,
        coalesce(trim(product_id, ' '), '') AS product_id,
        coalesce(trim(product_category, ' '), '') AS product_category,
        TRY_CAST(price_per_unit::VARCHAR AS DECIMAL(10, 2)) AS price_per_unit,
        coalesce(trim(payment_method, ' '), '') AS payment_method,
        {{real_day}} AS transaction_date,
        coalesce(trim(shipping_country, ' '), '') AS shipping_country,
        coalesce(is_returned, false) AS is_returned,
        TRY_CAST((price_per_unit * quantity)::VARCHAR AS DECIMAL(10, 2)) AS total_price
    )
    FROM wire
)
