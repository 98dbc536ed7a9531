SELECT race_id, lap_number,
       row_number() OVER (PARTITION BY race_id, lap_number
                          ORDER BY CASE WHEN position > 0 THEN position ELSE 99 END, driver_id) AS standing,
       driver_id, position, gap_to_leader, gap_to_ahead, coalesce(tire_compound, '') AS tire_compound,
       tire_age_laps, pit_stops_count, last_lap_time_ms
FROM ${race_state_vectors}
