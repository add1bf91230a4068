WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own_baskets FROM ({{basket_items}})
)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(DISTINCT user_id) AS buyers,
       count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT (user_id, transaction_date)) FROM items)
       / any_value(a.own_baskets * b.own_baskets) AS lift
FROM items AS a
JOIN items AS b USING (user_id, transaction_date)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b
HAVING buyers >= 3
