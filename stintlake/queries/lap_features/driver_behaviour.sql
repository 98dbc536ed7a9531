WITH laps AS ${_gapped_laps},
wears AS (
    SELECT season, round, team, driver, regr_slope(lap_time, tyre_life) AS wear
    FROM laps WHERE team IS NOT NULL GROUP BY ALL HAVING count(DISTINCT tyre_life) > 1
), advantages AS (
    SELECT own.driver, avg(mate.wear) - own.wear AS advantage
    FROM wears own JOIN wears mate USING (season, round, team)
    WHERE own.driver <> mate.driver
    GROUP BY season, round, team, own.driver, own.wear
), racing AS (
    SELECT driver, count(*) AS laps, avg(overtake_success) AS overtakes, stddev_samp(lap_time) AS spread,
           avg(lap_time) FILTER (gap < 1000) - avg(lap_time) FILTER (gap > 3000) AS slowdown
    FROM laps GROUP BY driver
)
SELECT driver, laps, 0.007 * throttle + 0.3 * overtakes AS aggression, 1 / (1 + spread) AS consistency,
       CASE WHEN slowdown > 1 THEN 0 ELSE 1 - slowdown END AS pressure_response, tire_management
FROM racing
LEFT JOIN (SELECT driver, avg(throttle) AS throttle FROM ${_finite_samples} GROUP BY driver) USING (driver)
LEFT JOIN (SELECT driver, avg(advantage) AS tire_management FROM advantages GROUP BY driver) USING (driver)
