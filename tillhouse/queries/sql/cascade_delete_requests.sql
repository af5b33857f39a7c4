WITH gone_customers AS (
    SELECT customer_id FROM customers
    SEMI JOIN (FROM work_requests WHERE kind = 'delete_customer') USING (customer_id)
),
gone_orders AS (
    SELECT order_id FROM store_orders
    WHERE customer_id IN (FROM gone_customers)
        OR order_id IN (SELECT order_id FROM work_requests WHERE kind = 'delete_order')
),
gone_suppliers AS (
    SELECT supplier_id FROM suppliers
    SEMI JOIN (FROM work_requests WHERE kind = 'delete_supplier') USING (supplier_id)
    EXCEPT
    SELECT supplier_id FROM products JOIN shipments USING (product_id)
),
gone_products AS (
    SELECT product_id FROM products ANTI JOIN shipments USING (product_id)
    WHERE supplier_id IN (FROM gone_suppliers)
        OR product_id IN (SELECT product_id FROM work_requests WHERE kind = 'delete_product')
)
SELECT 'customers' AS table_name, customer_id AS row_key FROM gone_customers
UNION ALL SELECT 'store_orders', order_id FROM gone_orders
UNION ALL SELECT 'suppliers', supplier_id FROM gone_suppliers
UNION ALL SELECT 'products', product_id FROM gone_products
UNION ALL SELECT 'payments', payment_id FROM payments WHERE order_id IN (FROM gone_orders)
UNION ALL SELECT 'order_items', order_item_id FROM order_items
    WHERE order_id IN (FROM gone_orders) OR product_id IN (FROM gone_products)
