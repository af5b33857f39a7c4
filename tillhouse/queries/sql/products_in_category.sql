SELECT * EXCLUDE (category, stock, supplier_id) FROM products WHERE category = 'Electronics'
