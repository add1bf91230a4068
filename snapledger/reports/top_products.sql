SELECT sale_month, product_category,
       row_number() OVER (
           PARTITION BY sale_month, product_category ORDER BY sum(net) DESC, product_id
       )::INT AS place,
       product_id,
       sum(net)::DECIMAL(20, 2) AS net_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM ({{valued_sales}})
WHERE is_returned IS NOT TRUE AND sale_month IS NOT NULL AND product_id <> ''
  AND product_category <> ''
GROUP BY sale_month, product_category, product_id
QUALIFY place <= 10
