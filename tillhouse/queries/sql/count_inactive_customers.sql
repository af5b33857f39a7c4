WITH recent AS (SELECT customer_id FROM store_orders WHERE order_date >= '2024-01-01')
SELECT (SELECT count(DISTINCT customer_id) FROM recent) AS recent_customers,
    (SELECT count(*) FROM recent WHERE customer_id IS NULL) AS recent_anonymous_orders,
    (SELECT count(*) FROM customers ANTI JOIN recent USING (customer_id)) AS inactive_customers,
    (SELECT count(*) FROM customers WHERE customer_id NOT IN (FROM recent)) AS inactive_strict
