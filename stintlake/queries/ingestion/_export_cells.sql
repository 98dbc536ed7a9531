-- One row per data line of an export and column of its table, with whether that is a duration column.
WITH lines AS (
    SELECT *, ${_export_table} AS table_name FROM ${_csv_lines}
), table_columns AS (
    SELECT DISTINCT table_name, unnest(header) AS column_name FROM lines
), cells AS (
    SELECT table_name, file_path, column_name, nullif(fields[list_position(header, column_name)], '') AS raw_value
    FROM lines JOIN table_columns USING (table_name) WHERE is_data
), measured AS (
    SELECT *, ${_day_form_seconds} AS seconds FROM cells
)
SELECT *, count(seconds) OVER (PARTITION BY table_name, column_name) > 0 AS is_duration FROM measured
