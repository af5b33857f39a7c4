WITH
-- include order_sizes
,
decided AS (
    SELECT DISTINCT customer_id,
        CASE
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown'
            WHEN customer_id IN (SELECT customer_id FROM store_orders WHERE order_status != 'completed')
                THEN 'refused'
            ELSE 'deleted'
        END AS outcome
    FROM work_requests WHERE kind = 'delete_customer' AND customer_id IS NOT NULL
)
SELECT d.customer_id, outcome, count(order_id) AS orders_deleted,
    coalesce(sum(item_count), 0)::BIGINT AS items_deleted,
    coalesce(sum(payment_count), 0)::BIGINT AS payments_deleted
FROM decided d LEFT JOIN order_sizes o ON o.customer_id = if(outcome = 'deleted', d.customer_id, NULL)
GROUP BY ALL
