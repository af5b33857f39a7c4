SELECT DISTINCT customer_id,
    CASE
        WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown'
        WHEN customer_id IN (SELECT customer_id FROM store_orders) THEN 'refused'
        ELSE 'deleted'
    END AS outcome
FROM work_requests WHERE kind = 'delete_customer' AND customer_id IS NOT NULL
