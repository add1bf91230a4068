WITH usual AS (
    SELECT product_id, list_sort(list(price_per_unit))[(count(*) + 1) // 2] AS median_price
    FROM stored_transactions
    WHERE price_per_unit IS NOT NULL AND product_id <> ''
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT transaction_id, product_id, price_per_unit, median_price,
       CASE WHEN price_per_unit > 10 * median_price THEN 'high'
            WHEN 10 * price_per_unit < median_price THEN 'low' END AS direction
FROM stored_transactions
JOIN usual USING (product_id)
WHERE median_price > 0 AND direction IS NOT NULL
