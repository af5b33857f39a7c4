SELECT order_id, customer_id, total_amount, coalesce(sum(amount), 0) AS paid_amount,
    total_amount - paid_amount AS balance
FROM store_orders LEFT JOIN payments USING (order_id)
GROUP BY order_id, customer_id, total_amount
HAVING total_amount > paid_amount
