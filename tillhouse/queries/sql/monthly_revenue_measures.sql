WITH valued AS (
    SELECT order_id, sum(i.price::DECIMAL(20,2) * quantity) AS paid,
        sum(p.price::DECIMAL(20,2) * quantity) AS listed
    FROM order_items i LEFT JOIN products p USING (product_id)
    GROUP BY order_id
)
SELECT store_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
    coalesce(sum(total_amount), 0) AS order_revenue,
    coalesce(sum(paid), 0) AS paid_price_revenue,
    coalesce(sum(listed), 0) AS list_price_revenue
FROM store_orders JOIN stores USING (store_id) LEFT JOIN valued USING (order_id)
GROUP BY ALL
