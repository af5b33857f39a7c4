SELECT name AS store_name, sum(price::DECIMAL(20,2) * quantity) AS monthly_revenue
FROM order_items JOIN store_orders USING (order_id) JOIN stores USING (store_id)
WHERE order_date BETWEEN '2024-01-01' AND '2024-01-31'
GROUP BY name
ORDER BY monthly_revenue DESC NULLS FIRST, name
