WITH
-- include store_totals
SELECT store_id, store_name, total_revenue FROM store_totals
