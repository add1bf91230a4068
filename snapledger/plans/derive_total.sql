SELECT *,
       CASE WHEN total_price IS NULL OR NOT isfinite(total_price) THEN 'uncomputable'
            WHEN incoming_total IS NULL THEN 'missing'
            WHEN incoming_total = total_price THEN 'equal'
            ELSE 'different' END AS verdict
FROM (
    SELECT record_id, total_price AS incoming_total, {{line_total}} AS total_price
    FROM wire_transactions
)
