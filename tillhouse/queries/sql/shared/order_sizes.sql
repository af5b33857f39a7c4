order_sizes AS (
    SELECT o.*,
        (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS item_count,
        (SELECT count(*) FROM payments p WHERE p.order_id = o.order_id) AS payment_count
    FROM store_orders o
)
