WITH shares AS (
    SELECT snapshot_id, previous_id, next_id, column_name, coalesce(trim(text, ' '), '') AS value,
           count(*) / any_value(records) AS share
    FROM wire_transactions
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (product_id, product_category, payment_method, shipping_country)
    )
    JOIN ({{snapshot_sequence}}) USING (snapshot_id)
    GROUP BY 1, 2, 3, 4, 5
),
newer AS (SELECT * FROM shares WHERE previous_id IS NOT NULL),
older AS (SELECT * REPLACE (next_id AS snapshot_id) FROM shares WHERE next_id IS NOT NULL)
SELECT snapshot_id, column_name,
       sum(abs(coalesce(newer.share, 0) - coalesce(older.share, 0))) / 2 AS distance,
       count(*) - count(older.share) AS new_values,
       count(*) - count(newer.share) AS lost_values
FROM newer
FULL JOIN older USING (snapshot_id, column_name, value)
GROUP BY snapshot_id, column_name
