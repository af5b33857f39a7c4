WITH sheets AS (FROM sheet_rows),
-- include sheet_cells
SELECT row_id, target_table, if(named, value_text, '2026-01-01')::DATE AS row_date,
    CASE
        WHEN NOT named THEN 'default'
        WHEN cell IS NULL THEN 'blank'
        WHEN value_text IS NULL THEN 'unparsable'
        ELSE 'given'
    END AS date_source
FROM sheet_cells WHERE defaulted
