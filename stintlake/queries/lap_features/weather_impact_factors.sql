WITH laps AS (
    SELECT DISTINCT season, round, driver, lap_number, circuit_id, ${_weather} AS weather,
           CASE WHEN isfinite(track_temp) THEN (floor(track_temp / 5) * 5)::BIGINT END AS track_temp_from,
           round(lap_time * 1000) AS lap_time_ms
    FROM session_laps
    WHERE session_type = 'R' AND lap_time > 60 AND lap_time < 200 AND circuit_id IS NOT NULL
)
SELECT *, median_lap_ms - circuit_baseline_ms AS weather_delta_ms, median_lap_ms / circuit_baseline_ms AS lap_time_factor
FROM (SELECT circuit_id, weather, track_temp_from, count(*) AS laps, median(lap_time_ms) AS median_lap_ms
      FROM laps GROUP BY ALL)
LEFT JOIN (SELECT circuit_id, median(lap_time_ms) AS circuit_baseline_ms FROM laps WHERE weather = 'dry' GROUP BY ALL)
    USING (circuit_id)
