SELECT stores.name AS store_name,
    coalesce(sum(products.price::DECIMAL(20,2) * quantity), 0) AS monthly_sales
FROM store_orders JOIN stores USING (store_id)
LEFT JOIN order_items USING (order_id)
LEFT JOIN products USING (product_id)
WHERE order_date BETWEEN '2024-01-01' AND '2024-01-31'
GROUP BY ALL
ORDER BY store_name
