WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
    a.baskets AS orders_a, b.baskets AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
