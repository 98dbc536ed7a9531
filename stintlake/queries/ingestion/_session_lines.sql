-- The data lines of the current session files that are accepted, with their session and dataset.
SELECT try_cast(split_part(file_path, '/', 2) AS BIGINT) AS season,
       try_cast(split_part(file_path, '/', 3) AS BIGINT) AS round,
       split_part(file_path, '/', 4) AS session_type,
       regexp_extract(split_part(file_path, '/', 5), '^(laps|weather|telemetry)') AS dataset, header, fields
FROM ${_csv_lines}
WHERE is_data AND ${_is_session_file}
