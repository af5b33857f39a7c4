WITH
-- include store_totals
SELECT * FROM store_totals
