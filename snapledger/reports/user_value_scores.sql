WITH buyers AS (
    SELECT user_id,
           (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS recency_days,
           count(DISTINCT transaction_date) AS purchase_days,
           sum(net)::DECIMAL(20, 2) AS net_spend
    FROM ({{valued_sales}})
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
       AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT
       AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
