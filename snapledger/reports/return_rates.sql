SELECT product_category, product_id,
       count(*) AS record_count,
       count(*) FILTER (is_returned) AS returned_count,
       returned_count / record_count AS return_rate,
       sum(returned_count) OVER category / sum(record_count) OVER category AS category_rate,
       sum(gross - net)::DECIMAL(20, 2) AS returned_revenue
FROM ({{valued_sales}})
WHERE is_returned IS NOT NULL AND product_id <> '' AND product_category <> ''
GROUP BY product_category, product_id
WINDOW category AS (PARTITION BY product_category)
