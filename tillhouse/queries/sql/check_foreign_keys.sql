WITH links(table_name, column_name, row_key, missing_id, parent) AS (
    SELECT 'employees', 'store_id', employee_id, store_id, 'stores' FROM employees
    UNION ALL SELECT 'employees', 'manager_id', employee_id, manager_id, 'employees' FROM employees
    UNION ALL SELECT 'products', 'supplier_id', product_id, supplier_id, 'suppliers' FROM products
    UNION ALL SELECT 'store_orders', 'customer_id', order_id, customer_id, 'customers' FROM store_orders
    UNION ALL SELECT 'store_orders', 'store_id', order_id, store_id, 'stores' FROM store_orders
    UNION ALL SELECT 'order_items', 'order_id', order_item_id, order_id, 'store_orders' FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', order_item_id, product_id, 'products' FROM order_items
    UNION ALL SELECT 'payments', 'order_id', payment_id, order_id, 'store_orders' FROM payments
    UNION ALL SELECT 'shipments', 'product_id', shipment_id, product_id, 'products' FROM shipments
    UNION ALL SELECT 'monthly_sales', 'store_id', NULL, store_id, 'stores' FROM monthly_sales
),
parents(parent, missing_id) AS (
    SELECT 'stores', store_id FROM stores
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'suppliers', supplier_id FROM suppliers
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'store_orders', order_id FROM store_orders
)
SELECT * EXCLUDE (parent) FROM links ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
