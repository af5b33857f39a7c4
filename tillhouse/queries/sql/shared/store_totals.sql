store_totals AS (
    SELECT s.store_id, s.name AS store_name, count(order_id) AS order_count,
        coalesce(sum(total_amount), 0) AS total_revenue
    FROM stores s LEFT JOIN store_orders o ON o.store_id = s.store_id
    GROUP BY ALL
)
