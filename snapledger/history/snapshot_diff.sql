WITH sent AS ({{last_sent}}),
snapshots AS ({{snapshot_sequence}}),
newer AS (SELECT sent.*, previous_id FROM sent JOIN snapshots USING (snapshot_id)),
older AS (SELECT sent.*, next_id FROM sent JOIN snapshots USING (snapshot_id)),
compared AS (
    SELECT coalesce(n.snapshot_id, o.next_id) AS snapshot_id,
           coalesce(n.transaction_id, o.transaction_id) AS transaction_id,
           coalesce(o.snapshot_id, n.previous_id) AS previous_snapshot_id,
           CASE WHEN o.record_id IS NULL THEN 'added'
                WHEN n.record_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           CASE WHEN change <> 'changed' THEN '' ELSE concat_ws(',',
               if(n.user_id IS DISTINCT FROM o.user_id, 'user_id', NULL),
               if(trim(n.product_id, ' ') IS DISTINCT FROM trim(o.product_id, ' '),
                  'product_id', NULL),
               if(trim(n.product_category, ' ') IS DISTINCT FROM trim(o.product_category, ' '),
                  'product_category', NULL),
               if(n.quantity IS DISTINCT FROM o.quantity, 'quantity', NULL),
               if(n.price_per_unit IS DISTINCT FROM o.price_per_unit, 'price_per_unit', NULL),
               if(trim(n.payment_method, ' ') IS DISTINCT FROM trim(o.payment_method, ' '),
                  'payment_method', NULL),
               if(trim(n.transaction_date, ' ') IS DISTINCT FROM trim(o.transaction_date, ' '),
                  'transaction_date', NULL),
               if(trim(n.shipping_country, ' ') IS DISTINCT FROM trim(o.shipping_country, ' '),
                  'shipping_country', NULL),
               if(n.is_returned IS DISTINCT FROM o.is_returned, 'is_returned', NULL)
           ) END AS changed_fields
    FROM newer AS n
    FULL JOIN older AS o ON n.transaction_id = o.transaction_id AND n.snapshot_id = o.next_id
)
SELECT *
FROM compared
WHERE snapshot_id IS NOT NULL AND previous_snapshot_id IS NOT NULL
  AND (change <> 'changed' OR changed_fields <> '')
