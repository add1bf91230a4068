SELECT snapshot_id,
       nullif(trim(transaction_id, ' '), '') AS transaction_id,
       CASE WHEN trim(transaction_id, ' ') <> '' THEN 'repeated' ELSE 'missing' END AS reason,
       count(*) AS record_count,
       count(DISTINCT (
           user_id, product_id, product_category, quantity, price_per_unit, payment_method,
           transaction_date, shipping_country, is_returned, total_price
       )) AS variants,
       min(record_id) AS first_record_id
FROM wire_transactions
GROUP BY 1, 2, 3
HAVING count(*) > 1 OR reason = 'missing'
