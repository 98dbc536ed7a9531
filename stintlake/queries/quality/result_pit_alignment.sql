SELECT season, round, driver_id, count(logged) AS stop_count, count(logged) <= 5 AS plausible
FROM (SELECT DISTINCT season, round, driver_id FROM ${conform_results} WHERE driver_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT season, round, driver_id, stop, lap, true AS logged FROM pit_stops) USING (season, round, driver_id)
GROUP BY ALL
