WITH sums AS (
    SELECT order_id, total_amount,
        (SELECT coalesce(sum(price::DECIMAL(20,2) * quantity), 0) FROM order_items i
         WHERE i.order_id = o.order_id) AS items_amount,
        (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.order_id = o.order_id) AS paid_amount
    FROM store_orders o
)
SELECT *, coalesce(items_amount = total_amount, false) AS items_match,
    CASE
        WHEN total_amount IS NULL THEN 'no_total'
        WHEN paid_amount = total_amount THEN 'settled'
        WHEN paid_amount = 0 THEN 'unpaid'
        WHEN paid_amount < total_amount THEN 'underpaid'
        ELSE 'overpaid'
    END AS payment_state
FROM sums
