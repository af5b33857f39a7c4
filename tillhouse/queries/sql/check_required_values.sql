WITH sheets AS (FROM sheet_rows),
-- include sheet_cells
SELECT row_id, target_table, column_name, if(named, 'blank', 'omitted') AS problem
FROM sheet_cells WHERE required AND cell IS NULL AND (named OR NOT defaulted)
