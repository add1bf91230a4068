WITH ranked AS (
    SELECT product_id,
           sum(net)::DECIMAL(20, 2) AS net_revenue,
           row_number() OVER in_order AS place,
           sum(sum(net)) OVER in_order AS so_far,
           sum(sum(net)) OVER () AS total
    FROM ({{valued_sales}})
    WHERE product_id <> ''
    GROUP BY product_id
    HAVING sum(net) > 0
    WINDOW in_order AS (ORDER BY sum(net) DESC, product_id)
)
SELECT product_id, net_revenue, place,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - net_revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - net_revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
