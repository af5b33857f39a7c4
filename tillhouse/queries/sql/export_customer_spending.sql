WITH
-- include customer_totals
SELECT * FROM customer_totals
