WITH sheets AS (FROM sheet_rows),
-- include sheet_cells
SELECT row_id, target_table, column_name, TRY_CAST(value_text AS DECIMAL(12,2)) AS bad_value
FROM sheet_cells WHERE bad_value < minimum
