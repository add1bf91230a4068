SELECT record_id, snapshot_id, column_name, length(trim(text, ' '))::INT AS length, max_length
FROM wire_transactions
UNPIVOT (
    text FOR column_name IN (
        transaction_id, product_id, product_category, payment_method, shipping_country
    )
)
JOIN (VALUES
    ('transaction_id', 20), ('product_id', 20), ('product_category', 100),
    ('payment_method', 50), ('shipping_country', 50)
) AS limits (column_name, max_length) USING (column_name)
WHERE length(trim(text, ' ')) > max_length
