SELECT * FROM store_orders WHERE strftime(order_date, '%Y-%m') = '2024-01'
