SELECT product_id, name AS product_name, count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity_sold
FROM products JOIN order_items USING (product_id)
GROUP BY ALL
