WITH
-- include order_sizes
SELECT DISTINCT r.order_id, o.order_id IS NOT NULL AS deleted,
    coalesce(item_count, 0) AS items_deleted, coalesce(payment_count, 0) AS payments_deleted
FROM work_requests r LEFT JOIN order_sizes o ON o.order_id = r.order_id
WHERE kind = 'delete_order' AND r.order_id IS NOT NULL
