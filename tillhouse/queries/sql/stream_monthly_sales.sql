SELECT name AS store_name, date_trunc('month', order_date)::DATE AS month_start,
    sum(price::DECIMAL(20,2) * quantity) AS monthly_revenue
FROM order_items JOIN store_orders USING (order_id) JOIN stores USING (store_id)
GROUP BY ALL
