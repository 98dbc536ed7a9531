WITH laps AS (
    SELECT DISTINCT * REPLACE (if(isnan(lap_time), NULL, lap_time) AS lap_time,
                               if(isnan(sector1_time), NULL, sector1_time) AS sector1_time,
                               if(isnan(sector2_time), NULL, sector2_time) AS sector2_time,
                               if(isnan(sector3_time), NULL, sector3_time) AS sector3_time,
                               if(isnan(track_temp), NULL, track_temp) AS track_temp,
                               if(isnan(air_temp), NULL, air_temp) AS air_temp)
    FROM session_laps
)
SELECT * FROM laps JOIN ${telemetry_lap_summary} USING (season, round, session_type, driver, lap_number)
