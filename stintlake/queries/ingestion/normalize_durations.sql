SELECT table_name, file_path, column_name, raw_value, seconds
FROM ${_export_cells}
WHERE is_duration AND table_name IN ('telemetry_all', 'telemetry_laps_all')
