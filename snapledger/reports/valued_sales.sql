-- The stored rows with their month and what each adds to gross and to net revenue.
SELECT *,
       date_trunc('month', transaction_date)::DATE AS sale_month,
       coalesce(total_price, 0) AS gross,
       CASE WHEN is_returned THEN 0 ELSE gross END AS net
FROM stored_transactions
