SELECT strategy_id, lap_number, compound,
       (own_ms + offset_ms + wear_ms * greatest(0, lap_number - last_stint_start) + stop_ms) / 1000 AS lap_time_s
FROM ${_strategy_laps}
