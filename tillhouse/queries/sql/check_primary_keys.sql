WITH sheets AS (FROM sheet_rows),
-- include sheet_cells
,
stored(target_table, row_key) AS (
    SELECT 'stores', store_id FROM stores
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'suppliers', supplier_id FROM suppliers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'store_orders', order_id FROM store_orders
    UNION ALL SELECT 'order_items', order_item_id FROM order_items
    UNION ALL SELECT 'payments', payment_id FROM payments
    UNION ALL SELECT 'shipments', shipment_id FROM shipments
),
offered AS (SELECT row_id, target_table, value_text::BIGINT AS row_key FROM sheet_cells WHERE is_key)
SELECT offered.*,
    CASE
        WHEN offered.row_key IS NULL THEN 'missing'
        WHEN stored.row_key IS NOT NULL THEN 'stored'
        WHEN count(*) OVER (PARTITION BY target_table, offered.row_key) > 1 THEN 'repeated'
    END AS problem
FROM offered LEFT JOIN stored USING (target_table, row_key)
QUALIFY problem IS NOT NULL
