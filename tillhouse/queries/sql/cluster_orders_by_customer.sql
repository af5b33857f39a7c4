SELECT * FROM store_orders
