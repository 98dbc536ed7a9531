WITH timed AS (SELECT * FROM session_laps WHERE circuit_id IS NOT NULL AND isfinite(lap_time)),
circuits AS (
    SELECT circuit_id, avg(lap_time) AS circuit_mean, stddev_samp(lap_time) AS circuit_std
    FROM timed GROUP BY circuit_id HAVING count(*) >= 5 AND count(DISTINCT lap_time) > 1
)
SELECT season, round, session_type, driver, lap_number, circuit_id, lap_time, circuit_mean, circuit_std,
       (lap_time - circuit_mean) / circuit_std AS z_score
FROM timed JOIN circuits USING (circuit_id)
WHERE abs(z_score) > 3
