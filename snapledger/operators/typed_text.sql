-- The staged records in stored types, and whether each has all its fields.
WITH records AS ({{csv_records}}),
shapes AS (SELECT ' *[+-]?\d+ *' AS whole, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS amount)
SELECT snapshot_id, file_id, record_no,
       nullif(trim(transaction_id, ' '), '') AS transaction_id,
       CASE WHEN regexp_full_match(user_id, whole) THEN TRY_CAST(user_id AS INT) END AS user_id,
       coalesce(trim(product_id, ' '), '') AS product_id,
       coalesce(trim(product_category, ' '), '') AS product_category,
       CASE WHEN regexp_full_match(quantity, whole) THEN TRY_CAST(quantity AS INT) END AS quantity,
       CASE WHEN regexp_full_match(price_per_unit, amount)
            THEN TRY_CAST(TRY_CAST(price_per_unit AS DOUBLE)::VARCHAR AS DECIMAL(10, 2))
       END AS price_per_unit,
       coalesce(trim(payment_method, ' '), '') AS payment_method,
       {{real_day}} AS transaction_date,
       coalesce(trim(shipping_country, ' '), '') AS shipping_country,
       coalesce(lower(trim(is_returned, ' ')) = 'true', false) AS is_returned,
       CASE WHEN regexp_full_match(total_price, amount)
            THEN TRY_CAST(TRY_CAST(total_price AS DOUBLE)::VARCHAR AS DECIMAL(10, 2))
       END AS total_price,
       list_count([
           transaction_id, user_id, product_id, product_category, quantity, price_per_unit,
           payment_method, transaction_date, shipping_country, is_returned, total_price
       ]) = 11 AS complete
FROM records, shapes
