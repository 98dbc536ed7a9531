WITH kept AS (
    SELECT season, round, driver, lap_number, team, circuit_id, lap_time, stint, tyre_life,
           CASE WHEN upper(compound) = 'INTER' THEN 'INTERMEDIATE' ELSE upper(compound) END AS compound,
           if(isnan(track_temp), NULL, track_temp) AS track_temp,
           mean_throttle, std_throttle, mean_brake, std_brake, mean_speed, max_speed
    FROM (SELECT DISTINCT * FROM session_laps WHERE session_type = 'R')
    JOIN ${telemetry_lap_summary} USING (season, round, session_type, driver, lap_number)
    WHERE tyre_life IS NOT NULL AND compound IS NOT NULL AND mean_throttle IS NOT NULL
      AND lap_time > 60 AND lap_time < 200
)
SELECT *, (compound = 'SOFT')::BIGINT AS compound_soft, (compound = 'MEDIUM')::BIGINT AS compound_medium,
       (compound = 'HARD')::BIGINT AS compound_hard, (compound = 'INTERMEDIATE')::BIGINT AS compound_intermediate,
       (compound = 'WET')::BIGINT AS compound_wet
FROM kept
