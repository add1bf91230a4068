WITH members AS (
    SELECT snapshot_id, request_id, pos,
           unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind,
           generate_subscripts(json_keys(record), 1) AS place
    FROM ({{delivered_records}})
),
typed AS (
    SELECT snapshot_id, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY snapshot_id, request_id, pos, field_name)
)
SELECT snapshot_id, field_name, json_type,
       count(*) AS record_count,
       field_name IN (
           'transaction_id', 'user_id', 'product_id', 'product_category', 'quantity',
           'price_per_unit', 'payment_method', 'transaction_date', 'shipping_country',
           'is_returned', 'total_price'
       ) AS declared,
       min(snapshot_id) OVER (PARTITION BY field_name, json_type) AS first_snapshot_id
FROM typed
GROUP BY snapshot_id, field_name, json_type
