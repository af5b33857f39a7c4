SELECT 'stores' AS table_name, count(*) AS row_count FROM stores
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'store_orders', count(*) FROM store_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'monthly_sales', count(*) FROM monthly_sales
