-- Telemetry with NaN and infinite times and readings as null.
SELECT * REPLACE (CASE WHEN isfinite(lap_seconds) THEN lap_seconds END AS lap_seconds,
                  CASE WHEN isfinite(throttle) THEN throttle END AS throttle,
                  CASE WHEN isfinite(speed) THEN speed END AS speed)
FROM telemetry_all
