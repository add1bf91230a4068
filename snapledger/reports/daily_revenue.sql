SELECT transaction_date,
       count(*) AS record_count,
       count(DISTINCT user_id) AS buyers,
       sum(gross)::DECIMAL(20, 2) AS gross_revenue,
       sum(net)::DECIMAL(20, 2) AS net_revenue,
       sum(sum(net)) OVER (
           ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING
       )::DECIMAL(20, 2) AS net_revenue_7d,
       sum(sum(net)) OVER (ORDER BY transaction_date)::DECIMAL(20, 2) AS net_revenue_to_date
FROM ({{valued_sales}})
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
