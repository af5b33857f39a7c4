WITH
-- include customer_totals
SELECT * FROM customer_totals ORDER BY total_spending DESC, customer_id
