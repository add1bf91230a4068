SELECT transaction_id,
       (price_per_unit::DECIMAL(21, 2) * quantity)::DECIMAL(21, 2) AS expected_total,
       (total_price - expected_total)::DECIMAL(22, 2) AS drift,
       abs(drift) * 200 <= abs(quantity::BIGINT) + 1 AS within_rounding
FROM stored_transactions
WHERE drift <> 0
