SELECT transaction_date, product_category,
       count(*) AS record_count,
       sum(total_price)::DECIMAL(20, 2) AS gross_revenue,
       sum(CASE WHEN is_returned THEN 0 ELSE total_price END)::DECIMAL(20, 2) AS net_revenue
FROM ({{stream_upsert}})
GROUP BY transaction_date, product_category
