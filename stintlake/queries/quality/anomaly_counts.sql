-- The anomaly report without its free-text detail.
WITH ranged AS ${_ranged_values},
findings (dataset, check_name, finding_count, min_value, max_value) AS (
    SELECT dataset, 'out_of_range_' || measure, count(*) FILTER (reading NOT BETWEEN low AND high), min(reading), max(reading)
    FROM ranged WHERE dataset = 'telemetry_all' GROUP BY dataset, measure
    UNION ALL SELECT dataset, unnest(['pit_stop_too_short', 'pit_stop_too_long']),
                     unnest([count(*) FILTER (reading < low), count(*) FILTER (reading > high)]), min(reading), max(reading)
              FROM ranged WHERE dataset = 'pit_stops' GROUP BY dataset
    UNION ALL SELECT 'laps_all', 'missing_driver_id', count(*) - count(driver_id), NULL, NULL FROM laps_all
    UNION ALL SELECT 'session_laps', 'missing_driver_id', count(*) - count(driver), NULL, NULL FROM session_laps
    UNION ALL SELECT 'session_laps', 'lap_time_outlier', count(*), NULL, NULL FROM ${lap_time_outliers}
    UNION ALL SELECT 'session_laps', 'invalid_compound', count(*), NULL, NULL FROM session_laps
              WHERE compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')
    UNION ALL SELECT 'telemetry_all', 'empty_session_telemetry', count(*), NULL, NULL FROM ${sessions_without_telemetry}
)
SELECT dataset, check_name, if(check_name = 'missing_driver_id', 'ERROR', 'WARNING') AS severity,
       finding_count, min_value, max_value,
       max(if(check_name = 'missing_driver_id', 2, 1)) OVER ()::BIGINT AS exit_status
FROM findings WHERE finding_count > 0
