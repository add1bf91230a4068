WITH texts AS (
    SELECT snapshot_id, column_name,
           count(*) - count(text) AS null_count,
           count(DISTINCT text) AS distinct_count,
           max(length(trim(text, ' ')))::INT AS max_length
    FROM wire_transactions
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (
            transaction_id, product_id, product_category, payment_method, transaction_date,
            shipping_country
        )
    )
    GROUP BY ALL
),
numbers AS (
    SELECT snapshot_id, column_name,
           count(*) - count(number) AS null_count,
           count(DISTINCT number) AS distinct_count,
           min(number) FILTER (isfinite(number) AND column_name <> 'is_returned') AS min_value,
           max(number) FILTER (isfinite(number) AND column_name <> 'is_returned') AS max_value
    FROM (SELECT * REPLACE (is_returned::INT AS is_returned) FROM wire_transactions)
    UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (user_id, quantity, price_per_unit, is_returned, total_price)
    )
    GROUP BY snapshot_id, column_name
),
overlong AS (SELECT snapshot_id, column_name, count(*) AS found FROM ({{length_check}}) GROUP BY ALL)
SELECT snapshot_id, column_name, null_count, distinct_count, max_length,
       CASE WHEN column_name <> 'transaction_date' THEN coalesce(found, 0) END AS overlong_count,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM texts
LEFT JOIN overlong USING (snapshot_id, column_name)
UNION ALL BY NAME
SELECT * FROM numbers
