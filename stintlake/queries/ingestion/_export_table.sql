-- An expression: the table that the export at file_path belongs to, if any.
CASE WHEN regexp_full_match(file_path, 'export/[^/]+/laps_[0-9]{4}\.csv') THEN 'laps_all'
     WHEN regexp_full_match(file_path, 'export/[^/]+/telemetry/telemetry_[0-9]{4}\.csv') THEN 'telemetry_all'
     WHEN regexp_full_match(file_path, 'export/[^/]+/telemetry/laps_[0-9]{4}\.csv') THEN 'telemetry_laps_all'
     ELSE nullif(regexp_extract(file_path,
          '^export/[^/]+/(circuits|drivers|pit_stops|race_results|lap_times|session_laps|lap_telemetry)\.csv$', 1), '') END
