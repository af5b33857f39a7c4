SELECT product_id, name AS product_name, units AS total_quantity_sold
FROM products
JOIN (SELECT product_id, sum(quantity)::BIGINT AS units FROM order_items GROUP BY ALL) USING (product_id)
ORDER BY units DESC NULLS FIRST, product_id
