WITH newest AS (
    SELECT file_path, max(landed_at) AS landed_at FROM raw_files GROUP BY file_path
), listed AS (
    SELECT file_path, season, round, dataset FROM ${_race_files}
    UNION ALL
    SELECT file_path, split_part(file_path, '/', 2)::BIGINT, split_part(file_path, '/', 3)::BIGINT,
           'session_' || regexp_extract(split_part(file_path, '/', 5), '^(laps|weather|telemetry)')
    FROM newest WHERE ${_is_session_file}
), units AS (
    SELECT season, round, dataset, count(*) AS files, if(max(landed_at) < '2024-08-19', 1, 2)::BIGINT AS loaded_in_run
    FROM listed JOIN newest USING (file_path) GROUP BY ALL
), stored AS (
    SELECT season, round, 'results' AS dataset FROM ${json_race_results}
    UNION ALL SELECT season, round, 'laps' FROM ${json_lap_timings}
    UNION ALL SELECT season, round, 'pit_stops' FROM ${json_pit_stops}
    UNION ALL SELECT season, round, 'qualifying' FROM ${json_qualifying}
    UNION ALL SELECT season, round, 'session_' || dataset FROM ${_session_lines}
), vectors AS (
    SELECT season, round, count(DISTINCT (driver_id, lap)) AS state_rows
    FROM ${json_lap_timings} WHERE driver_id IS NOT NULL AND lap IS NOT NULL GROUP BY ALL
)
SELECT season, round, dataset, files, coalesce(row_count, 0) AS row_count, loaded_in_run,
       coalesce(state_rows, 0) AS state_rows
FROM units
LEFT JOIN (SELECT *, count(*) AS row_count FROM stored GROUP BY ALL) USING (season, round, dataset)
LEFT JOIN vectors USING (season, round)
