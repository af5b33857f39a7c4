SELECT * FROM store_orders
WHERE customer_id IN (SELECT customer_id FROM work_requests WHERE kind = 'get_orders')
