customer_totals AS (
    SELECT c.customer_id, c.name AS customer_name, coalesce(spent, 0) AS total_spending
    FROM customers c
    LEFT JOIN (SELECT customer_id, sum(total_amount) AS spent FROM store_orders GROUP BY ALL)
    USING (customer_id)
)
