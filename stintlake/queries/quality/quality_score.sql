WITH rules (table_name, column_name, low, high) AS (
    VALUES ('session_laps', 'lap_time', 60, 300), ('telemetry_all', 'speed', 0, 400), ('telemetry_all', 'throttle', 0, 100),
           ('telemetry_all', 'n_gear', 0, 8), ('telemetry_all', 'rpm', 0, 20000)
), per_column AS (
    SELECT table_name, count(*) AS row_count,
           floor(10000 * (count(*) - count(number) - count(text)) / count(*) + 0.5) / 100 AS null_pct,
           CASE WHEN low IS NOT NULL
                THEN floor(10000 * count(*) FILTER (number NOT BETWEEN low AND high) / count(*) + 0.5) / 100 END AS outside_pct
    FROM ${_lake_cells} LEFT JOIN rules USING (table_name, column_name)
    GROUP BY table_name, column_name, low
), distinct_rows (table_name, different) AS (
    SELECT 'laps_all', count(*) FROM (SELECT DISTINCT * FROM laps_all)
    UNION ALL SELECT 'session_laps', count(*) FROM (
        SELECT DISTINCT * EXCLUDE (lap_time, sector1_time, sector2_time, sector3_time, track_temp, air_temp),
               list_transform([lap_time, sector1_time, sector2_time, sector3_time, track_temp, air_temp],
                              lambda reading: if(isnan(reading), NULL, reading))
        FROM session_laps)
    UNION ALL SELECT 'telemetry_all', count(*) FROM (
        SELECT DISTINCT * EXCLUDE (lap_seconds, rpm, speed, throttle, distance, x, y, z),
               list_transform([lap_seconds, rpm, speed, throttle, distance, x, y, z],
                              lambda reading: if(isnan(reading), NULL, reading))
        FROM telemetry_all)
), scored AS (
    SELECT table_name, row_count - different AS duplicate_rows, 100 - avg(null_pct) AS completeness,
           100 - coalesce(avg(outside_pct), 0) AS validity,
           100 - floor(10000 * (row_count - different) / row_count + 0.5) / 100 AS consistency
    FROM per_column JOIN distinct_rows USING (table_name) GROUP BY table_name, row_count, different
)
SELECT *, (completeness + validity + consistency) / 3 AS overall_score,
       CASE WHEN overall_score >= 90 THEN 'high' WHEN overall_score >= 70 THEN 'medium'
            WHEN overall_score >= 50 THEN 'low' ELSE 'invalid' END AS quality_level
FROM scored
