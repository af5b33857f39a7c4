WITH purged AS (
    SELECT customer_id FROM customers
    EXCEPT
    SELECT customer_id FROM store_orders WHERE order_date >= '2024-01-01'
),
order_fates AS (
    SELECT order_id, CASE
        WHEN customer_id IN (FROM purged) THEN 'purged'
        WHEN order_id IN (SELECT order_id FROM work_requests WHERE kind = 'delete_order') THEN 'deleted'
    END AS fate
    FROM store_orders
),
fates(table_name, row_key, fate) AS (
    SELECT 'customers', customer_id, if(customer_id IN (FROM purged), 'purged', NULL) FROM customers
    UNION ALL SELECT 'store_orders', order_id, fate FROM order_fates
    UNION ALL SELECT 'order_items', order_item_id, fate FROM order_items LEFT JOIN order_fates USING (order_id)
    UNION ALL SELECT 'payments', payment_id, fate FROM payments LEFT JOIN order_fates USING (order_id)
    UNION ALL SELECT unnest(['customers', 'store_orders', 'order_items', 'payments']), NULL, NULL
)
SELECT table_name, count(row_key) AS rows_before,
    count(row_key) FILTER (fate = 'purged') AS rows_purged,
    count(row_key) FILTER (fate = 'deleted') AS rows_deleted,
    count(row_key) FILTER (fate IS NULL) AS rows_after
FROM fates GROUP BY table_name
