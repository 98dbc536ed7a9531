-- Every value that has a plausible range, with that range. NaN and unreadable times are null.
SELECT 'laps_all' AS dataset, 'lap_time' AS measure, ${_time_text_ms} / 1000 AS reading, 60.0 AS low, 300 AS high
FROM (SELECT lap_time AS time_text FROM laps_all)
UNION ALL SELECT 'session_laps', 'lap_time', if(isnan(lap_time), NULL, lap_time), 60, 300 FROM session_laps
UNION ALL SELECT 'telemetry_all', 'speed', if(isnan(speed), NULL, speed), 0, 400 FROM telemetry_all
UNION ALL SELECT 'telemetry_all', 'throttle', if(isnan(throttle), NULL, throttle), 0, 100 FROM telemetry_all
UNION ALL SELECT 'telemetry_all', 'gear', n_gear, 0, 8 FROM telemetry_all
UNION ALL SELECT 'telemetry_all', 'rpm', if(isnan(rpm), NULL, rpm), 0, 20000 FROM telemetry_all
UNION ALL SELECT 'race_results', 'position', position, 1, 20 FROM race_results
UNION ALL SELECT 'pit_stops', 'duration', ${_time_text_ms} / 1000, 1.5, 60 FROM (SELECT duration AS time_text FROM pit_stops)
