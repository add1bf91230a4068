SELECT *, (SELECT count(*) FROM ({{insert_faults}}) WHERE faults NOT LIKE '%too_long%') AS table_rows
FROM (VALUES
    (1, 'transaction_id', 'varchar(20)', 'NO'),
    (2, 'user_id', 'int', 'YES'),
    (3, 'product_id', 'varchar(20)', 'YES'),
    (4, 'product_category', 'varchar(100)', 'YES'),
    (5, 'quantity', 'int', 'YES'),
    (6, 'price_per_unit', 'decimal(10,2)', 'YES'),
    (7, 'payment_method', 'varchar(50)', 'YES'),
    (8, 'transaction_date', 'date', 'YES'),
    (9, 'shipping_country', 'varchar(50)', 'YES'),
    (10, 'is_returned', 'boolean', 'YES'),
    (11, 'total_price', 'decimal(10,2)', 'YES')
) AS listing (ordinal_position, column_name, data_type, is_nullable)
