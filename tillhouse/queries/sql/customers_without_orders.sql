SELECT * FROM customers ANTI JOIN store_orders USING (customer_id)
