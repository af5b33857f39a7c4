SELECT coalesce(customers.customer_id::VARCHAR, 'No Customer') AS customer_id,
    coalesce(name, 'N/A') AS customer_name,
    coalesce(store_orders.order_id::VARCHAR, 'No Order') AS order_id,
    coalesce(order_date::VARCHAR, 'N/A') AS order_date,
    coalesce(total_amount::VARCHAR, '0.00') AS total_amount
FROM customers FULL JOIN store_orders USING (customer_id)
ORDER BY customers.customer_id NULLS LAST, store_orders.order_id NULLS LAST
