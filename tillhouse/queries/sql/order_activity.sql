SELECT order_id, order_date, label AS order_status
FROM store_orders JOIN (VALUES ('Active'), ('Inactive')) AS labels(label)
    ON label = 'Active' OR order_date < '2025-01-01'
