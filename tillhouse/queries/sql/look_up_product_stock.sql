SELECT product_id, name, stock
FROM products SEMI JOIN (FROM work_requests WHERE kind = 'get_stock') USING (product_id)
