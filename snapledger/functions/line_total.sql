-- Expression: price times quantity, rounded to cents as a double. What is too large has no cents.
coalesce(
    TRY_CAST((price_per_unit * quantity)::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE,
    price_per_unit * quantity
)
