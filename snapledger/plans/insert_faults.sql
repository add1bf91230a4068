-- stored_transactions as a batch for an empty table, with what each row would be refused for.
SELECT *,
       concat_ws(
           ',',
           CASE WHEN coalesce(trim(transaction_id, ' '), '') = '' THEN 'transaction_id:missing'
                WHEN count(*) OVER (PARTITION BY transaction_id) > 1
                THEN 'transaction_id:repeated_key' END,
           CASE WHEN length(transaction_id) > 20 THEN 'transaction_id:too_long' END,
           CASE WHEN length(product_id) > 20 THEN 'product_id:too_long' END,
           CASE WHEN length(product_category) > 100 THEN 'product_category:too_long' END,
           CASE WHEN length(payment_method) > 50 THEN 'payment_method:too_long' END,
           CASE WHEN length(shipping_country) > 50 THEN 'shipping_country:too_long' END
       ) AS faults
FROM stored_transactions
