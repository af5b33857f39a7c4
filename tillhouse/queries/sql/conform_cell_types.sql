WITH sheets AS (FROM sheet_rows),
-- include sheet_cells
SELECT row_id, target_table, column_name, value_text,
    CASE
        WHEN cell IS NULL OR value_text IS NOT NULL THEN NULL
        WHEN kind = 'text' THEN 'too_long'
        WHEN kind IN ('id', 'int') AND regexp_full_match(bare, '-?[0-9]+(\.0)?') THEN 'overflow'
        WHEN kind = 'money' AND regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') THEN 'overflow'
        ELSE 'unparsable'
    END AS problem
FROM sheet_cells WHERE named
