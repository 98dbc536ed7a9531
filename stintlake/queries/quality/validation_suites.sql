WITH ranges (dataset, measure) AS (
    VALUES ('laps_all', 'lap_time'), ('session_laps', 'lap_time'), ('telemetry_all', 'speed'),
           ('telemetry_all', 'throttle'), ('telemetry_all', 'gear'), ('telemetry_all', 'rpm'),
           ('race_results', 'position'), ('pit_stops', 'duration')
), counted (dataset, check_name, failed_rows, total_rows) AS (
    SELECT dataset, measure || '_range', count(*) FILTER (reading NOT BETWEEN low AND high), count(reading)
    FROM ranges LEFT JOIN ${_ranged_values} USING (dataset, measure) GROUP BY dataset, measure
    UNION ALL SELECT unnest(['laps_all', 'session_laps']), 'required_columns', 0, 0
    UNION ALL SELECT 'laps_all', 'driver_not_null', count(*) - count(driver_id), count(*) FROM laps_all
    UNION ALL SELECT 'session_laps', 'driver_not_null', count(*) - count(driver), count(*) FROM session_laps
    UNION ALL SELECT 'pit_stops', 'driver_not_null', count(*) - count(driver_id), count(*) FROM pit_stops
    UNION ALL SELECT 'laps_all', 'lap_positive', count(*) FILTER (lap <= 0), count(lap) FROM laps_all
    UNION ALL SELECT 'session_laps', 'lap_positive', count(*) FILTER (lap_number <= 0), count(lap_number) FROM session_laps
    UNION ALL SELECT 'session_laps', 'compound_valid',
                     count(*) FILTER (compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')),
                     count(compound) FROM session_laps
    UNION ALL SELECT 'race_results', 'duplicate_positions',
                     count(position) - count(DISTINCT (season, round, position)) FILTER (position IS NOT NULL),
                     count(*) FROM race_results
)
SELECT dataset, check_name,
       failed_rows = 0 AND (total_rows > 0 OR NOT suffix(check_name, '_range')) AS passed,
       check_name IN ('required_columns', 'driver_not_null') AND dataset <> 'pit_stops' AS critical,
       failed_rows, total_rows
FROM counted
