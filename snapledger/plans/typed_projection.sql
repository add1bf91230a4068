SELECT * EXCLUDE (snapshot_id, complete),
       concat_ws(',',
           CASE WHEN user_id IS NULL THEN 'user_id' END,
           CASE WHEN quantity IS NULL THEN 'quantity' END,
           CASE WHEN price_per_unit IS NULL THEN 'price_per_unit' END,
           CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
           CASE WHEN total_price IS NULL THEN 'total_price' END
       ) AS failed_fields
FROM ({{typed_text}})
