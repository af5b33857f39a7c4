SELECT store_id, strftime(order_date, '%b') AS month, coalesce(sum(total_amount), 0) AS total_sales
FROM store_orders JOIN stores USING (store_id)
WHERE year(order_date) = 2024
GROUP BY ALL
