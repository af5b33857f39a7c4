SELECT customers.customer_id, name AS customer_name, order_id, order_date, total_amount
FROM store_orders LEFT JOIN customers USING (customer_id)
ORDER BY order_id
