WITH sheets AS (FROM sheet_rows),
-- include sheet_records
SELECT target_table, count(DISTINCT file_id) AS file_count, count(*) AS row_count,
    count(*) FILTER (bad_header) AS bad_header_rows,
    count(*) FILTER (unconvertible) AS unconvertible_rows,
    count(*) FILTER (missing_value) AS missing_value_rows,
    count(*) FILTER (out_of_range) AS out_of_range_rows,
    count(*) FILTER (well_formed) AS well_formed_rows
FROM sheet_records GROUP BY target_table
