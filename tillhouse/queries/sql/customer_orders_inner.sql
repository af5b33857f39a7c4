SELECT customer_id, name AS customer_name, order_id, order_date, total_amount
FROM store_orders JOIN customers USING (customer_id)
ORDER BY customer_id, order_id
