SELECT race_id, lap_number, max(lap_number) OVER (PARTITION BY race_id) AS total_laps,
       first(weather ORDER BY standing) AS weather,
       first(track_temp ORDER BY standing) AS track_temp,
       first(air_temp ORDER BY standing) AS air_temp,
       list(struct_pack(standing, driver_id, position, gap_to_leader, gap_to_ahead, last_lap_time_ms,
                        tire_compound, tire_age_laps, pit_stops_count, fuel_remaining_kg,
                        sector1_time, sector2_time, sector3_time) ORDER BY standing) AS drivers
FROM ${lap_standings}
JOIN (SELECT race_id, driver_id, lap_number, weather, track_temp, air_temp, fuel_remaining_kg,
             sector1_time, sector2_time, sector3_time
      FROM ${race_state_vectors}) USING (race_id, driver_id, lap_number)
GROUP BY race_id, lap_number
