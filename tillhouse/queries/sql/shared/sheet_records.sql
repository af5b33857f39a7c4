-- include sheet_cells
,
flagged AS (
    SELECT row_id, file_id, target_table,
        max(value_text) FILTER (is_key)::BIGINT AS row_key,
        map_from_entries(list((column_name, if(defaulted AND NOT named, '2026-01-01', value_text)))) AS v,
        list(column_name) FILTER (named) AS named_columns,
        count(*) FILTER (named) != max(len(header)) AS bad_header,
        bool_or(cell IS NOT NULL AND value_text IS NULL) AS unconvertible,
        bool_or(required AND cell IS NULL AND (named OR NOT defaulted)) AS missing_value,
        coalesce(bool_or(TRY_CAST(value_text AS DECIMAL(12,2)) < minimum), false) AS out_of_range
    FROM sheet_cells
    GROUP BY row_id, file_id, target_table
),
sheet_records AS (
    SELECT *, NOT (bad_header OR unconvertible OR missing_value OR out_of_range) AS well_formed
    FROM flagged
)
