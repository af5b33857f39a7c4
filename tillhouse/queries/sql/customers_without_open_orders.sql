SELECT * FROM customers
ANTI JOIN (FROM store_orders WHERE order_status != 'completed') USING (customer_id)
