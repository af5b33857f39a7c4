WITH sold AS (
    SELECT store_id, product_id, products.name AS product_name, sum(quantity)::BIGINT AS units
    FROM order_items JOIN products USING (product_id)
    JOIN store_orders USING (order_id) JOIN stores USING (store_id)
    WHERE quantity IS NOT NULL
    GROUP BY ALL
)
SELECT store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_id))::INTEGER AS sales_rank,
    product_id, product_name, units
FROM sold
QUALIFY sales_rank <= 10
