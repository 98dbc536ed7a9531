WITH totals AS (
    SELECT season, round, driver_id, coalesce(sum(lap_time_ms), 0) AS total_ms,
           first(position ORDER BY lap_number DESC) AS actual_position
    FROM ${normalize_lap_times} GROUP BY ALL
), simulated AS (
    -- Rounding to a nanosecond removes the noise of adding laps as floats, so that ties are ties.
    SELECT strategy_id, round(sum(lap_time_s) * 1000, 6) AS simulated_ms FROM ${strategy_lap_costs} GROUP BY ALL
), placed AS (
    SELECT strategy_id, season, round, driver_id, actual_position, total_ms, simulated_ms
    FROM simulated JOIN strategies USING (strategy_id) JOIN totals USING (season, round, driver_id)
), ranked AS (
    SELECT *, 1 + (SELECT count(*) FROM totals rival
                   WHERE rival.season = own.season AND rival.round = own.round AND rival.driver_id <> own.driver_id
                     AND (rival.total_ms < own.simulated_ms
                          OR rival.total_ms = own.simulated_ms AND rival.driver_id < own.driver_id)) AS simulated_position
    FROM placed own
)
SELECT strategy_id, season, round, driver_id, actual_position, simulated_position,
       actual_position - simulated_position AS position_delta, total_ms / 1000 AS actual_total_time_s,
       simulated_ms / 1000 AS simulated_total_time_s, (total_ms - simulated_ms) / 1000 AS time_delta_s
FROM ranked
