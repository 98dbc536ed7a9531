WITH dated AS (
    SELECT season, round, session_type, driver, lap_number, lap_seconds, throttle, brake, ${_era} AS era
    FROM ${_finite_samples} WHERE season IS NOT NULL
), tyres AS (
    SELECT DISTINCT season, round, session_type, driver, lap_number, upper(compound) AS name FROM session_laps
)
SELECT dated.*,
       CASE name WHEN 'OPTION' THEN 'SOFT' WHEN 'PRIME' THEN 'MEDIUM' WHEN 'INTER' THEN 'INTERMEDIATE' ELSE name END AS compound,
       (throttle - avg(throttle) OVER own) / coalesce(nullif(stddev_samp(throttle) OVER own, 0), 1) AS throttle_z,
       (brake::INT - avg(brake::INT) OVER own) / coalesce(nullif(stddev_samp(brake::INT) OVER own, 0), 1) AS brake_z
FROM dated LEFT JOIN tyres USING (season, round, session_type, driver, lap_number)
WINDOW own AS (PARTITION BY era)
