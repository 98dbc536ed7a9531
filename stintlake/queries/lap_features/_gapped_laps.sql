-- The usable laps with their positions and the milliseconds to the car ahead.
SELECT *, cum_time_ms - lag(cum_time_ms) OVER (PARTITION BY season, round, lap_number ORDER BY position) AS gap
FROM ${clean_laps} JOIN ${positions_and_overtakes} USING (season, round, driver, lap_number)
