SELECT record_id, held.price_per_unit, held.total_price,
       (sent.price_per_unit IS NOT NULL AND held.price_per_unit IS NULL)
       OR (sent.price_per_unit * sent.quantity IS NOT NULL AND held.total_price IS NULL)
       AS out_of_range
FROM wire_transactions AS sent
JOIN ({{checked_records}}) AS held USING (record_id)
