WITH
-- include store_totals
,
-- include customer_totals
SELECT report, unnest(['CSV', 'XLSX']) AS file_format, entity_id, entity_name, amount
FROM (
    SELECT 'monthly_revenue_per_store', store_id, store_name, total_revenue FROM store_totals
    UNION ALL
    SELECT 'customer_total_spending', * FROM customer_totals
) AS reports(report, entity_id, entity_name, amount)
