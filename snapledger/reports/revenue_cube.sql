SELECT grouping(sale_month, product_category, payment_method, shipping_country)::INT AS rolled_up,
       sale_month, product_category, payment_method, shipping_country,
       count(*) AS record_count,
       sum(gross)::DECIMAL(20, 2) AS gross_revenue,
       sum(gross - net)::DECIMAL(20, 2) AS returned_revenue
FROM ({{valued_sales}})
GROUP BY CUBE (sale_month, product_category, payment_method, shipping_country)
HAVING count(*) > 0
