SELECT race_id, driver_id, lap_number,
       list(list_transform([lap_time_ms, tire_age_laps, gap_to_car_ahead_ms, gap_to_leader_ms, position, lap_time_delta,
                            compound_soft, compound_medium, compound_hard], lambda input: coalesce(input, 0)))
           OVER (PARTITION BY race_id, driver_id ORDER BY lap_number ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history,
       circuit_id_enc, year, coalesce(pit_stop_flag, 0) AS pit_label
FROM ${_split_laps}
QUALIFY len(history) = 10
