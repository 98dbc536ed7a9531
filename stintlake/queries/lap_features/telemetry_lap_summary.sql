SELECT season, round, session_type, driver, lap_number, count(*) AS samples,
       avg(throttle) AS mean_throttle, stddev_samp(throttle) AS std_throttle,
       avg(speed) AS mean_speed, max(speed) AS max_speed,
       avg(brake::INT) AS mean_brake, stddev_samp(brake::INT) AS std_brake,
       count(*) FILTER (brake) AS brake_count, avg(drs) AS drs_usage
FROM ${_finite_samples}
WHERE season + round + lap_number IS NOT NULL AND session_type || driver IS NOT NULL
GROUP BY ALL
