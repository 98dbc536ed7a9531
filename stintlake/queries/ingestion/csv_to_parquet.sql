WITH per_column AS (
    SELECT table_name, column_name, is_duration, count(*) AS row_count,
           count(*) - CASE WHEN is_duration THEN count(seconds) ELSE count(raw_value) END AS null_cells
    FROM ${_export_cells} GROUP BY table_name, column_name, is_duration
)
SELECT table_name, max(row_count) AS row_count,
       string_agg(column_name, ',' ORDER BY column_name) AS column_names,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_duration), '') AS duration_columns,
       sum(null_cells)::BIGINT AS null_cells
FROM per_column GROUP BY table_name
