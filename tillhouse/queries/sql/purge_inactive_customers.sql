WITH
-- include order_sizes
SELECT customer_id, max(order_date) AS last_order_date, count(order_id) AS orders_deleted,
    coalesce(sum(item_count), 0)::BIGINT AS items_deleted,
    coalesce(sum(payment_count), 0)::BIGINT AS payments_deleted
FROM customers LEFT JOIN order_sizes USING (customer_id)
GROUP BY customer_id
HAVING count(*) FILTER (order_date >= '2024-01-01') = 0
