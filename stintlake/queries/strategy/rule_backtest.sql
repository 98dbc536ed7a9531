-- The rule's plans take the name of the strategies table, so they are rated like supplied ones.
WITH windows AS ${pit_windows},
chosen AS (
    SELECT *, 'last_lap' AS basis FROM windows WHERE is_latest
    UNION ALL SELECT *, 'first_lap' FROM windows QUALIFY lap_number = min(lap_number) OVER (PARTITION BY race_id, driver_id)
), strategies AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY race_id, driver_id, basis) AS strategy_id, race_id, driver_id, basis,
           split_part(race_id, '_', 1)::BIGINT AS season, split_part(race_id, '_', 2)::BIGINT AS round,
           [{'pit_lap': floor((window_start + window_end) / 2)::BIGINT, 'compound': recommended_compound}] AS stops
    FROM chosen
)
SELECT race_id, strategies.driver_id, basis, stops[1].pit_lap AS pit_lap, stops[1].compound AS compound,
       actual_position, simulated_position, -position_delta AS position_delta,
       pit_timing_matches, pit_timing_total, compound_matches, compound_total
FROM strategies JOIN ${strategy_vs_actual} USING (strategy_id) JOIN ${stop_accuracy} USING (strategy_id)
