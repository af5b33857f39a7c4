SELECT customer_id, max(order_date) AS last_order_date
FROM customers LEFT JOIN store_orders USING (customer_id)
GROUP BY customer_id
HAVING count(*) FILTER (order_date >= '2024-01-01') = 0
