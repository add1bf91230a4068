WITH dated AS (
    SELECT *, min(sale_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM ({{valued_sales}})
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL)
SELECT cohort_month,
       date_diff('month', cohort_month, sale_month)::INT AS months_since,
       count(DISTINCT user_id) AS active_users,
       cohort_users,
       active_users / cohort_users AS retention,
       sum(gross)::DECIMAL(20, 2) AS gross_revenue
FROM dated
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
