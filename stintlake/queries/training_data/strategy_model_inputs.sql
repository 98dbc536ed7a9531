SELECT race_id, driver_id, lap_number, split, year, circuit_id_enc,
       coalesce(tire_age_laps, 0) AS tire_age_laps, coalesce(gap_to_car_ahead_ms, 0) AS gap_to_car_ahead_ms,
       coalesce(gap_to_leader_ms, 0) AS gap_to_leader_ms, coalesce(laps.position, 0) AS position,
       coalesce(laps.lap_time_delta, 0) AS lap_time_delta, coalesce(gap_delta, 0) AS gap_delta,
       compound_soft, compound_medium, compound_hard, compound_inter, compound_wet,
       laps.position + laps.lap_time_delta / 1000 AS strategy_score
FROM ${_split_laps} laps
