WITH
-- include order_sizes
SELECT order_id, item_count FROM order_sizes
