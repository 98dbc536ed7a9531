SELECT race_id, driver_id, lap_number, last_lap_time_ms AS lap_time_ms, tire_compound, tire_age_laps,
       round(gap_to_ahead * 1000)::BIGINT AS gap_to_car_ahead_ms, round(gap_to_leader * 1000)::BIGINT AS gap_to_leader_ms,
       position, pit_stop_flag, season AS year, circuit_id, race_name
FROM ${race_state_vectors} JOIN ${race_catalog} USING (race_id)
