WITH sheets AS (FROM sheet_rows),
-- include sheet_cells
,
stored(target_table, column_name, cell, holders) AS (
    SELECT 'customers', 'email', email, count(*) FROM customers GROUP BY email
    UNION ALL SELECT 'customers', 'phone', phone, count(*) FROM customers GROUP BY phone
    UNION ALL SELECT 'suppliers', 'phone', phone, count(*) FROM suppliers GROUP BY phone
)
SELECT row_id, target_table, column_name, cell AS cell_text, coalesce(holders, 0) AS stored_count,
    count(*) OVER (PARTITION BY target_table, column_name, cell) AS sheet_count
FROM sheet_cells LEFT JOIN stored USING (target_table, column_name, cell)
WHERE column_name IN ('email', 'phone') AND cell IS NOT NULL
QUALIFY stored_count + sheet_count > 1
