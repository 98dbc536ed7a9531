WITH numbered AS (
    SELECT * REPLACE (coalesce(tire_compound, '') AS tire_compound),
           row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap_number) AS place,
           CASE WHEN last_lap_time_ms > 0 AND best_lap_time_ms > 0 THEN last_lap_time_ms / best_lap_time_ms END AS ratio
    FROM ${race_state_vectors} WHERE split_part(race_id, '_', 1)::BIGINT BETWEEN 2018 AND 2024
)
SELECT a.race_id, a.driver_id, a.lap_number, a.position, a.gap_to_leader, a.gap_to_ahead, a.tire_age_laps,
       a.pit_stops_count, a.fuel_remaining_kg, a.last_lap_time_ms, a.best_lap_time_ms,
       a.sector1_time, a.sector2_time, a.sector3_time, a.tire_compound, a.weather,
       b.pit_stop_flag AS pit, if(b.pit_stop_flag = 1, b.tire_compound, '') AS compound,
       CASE WHEN a.ratio < 1.005 THEN 'PUSH' WHEN a.ratio > 1.02 THEN 'SAVE' ELSE 'BALANCED' END AS driving_mode,
       a.position - b.position AS reward, b.position AS next_position, b.gap_to_leader AS next_gap_to_leader,
       b.gap_to_ahead AS next_gap_to_ahead, b.tire_age_laps AS next_tire_age_laps,
       b.pit_stops_count AS next_pit_stops_count, b.fuel_remaining_kg AS next_fuel_remaining_kg,
       b.last_lap_time_ms AS next_last_lap_time_ms, b.tire_compound AS next_tire_compound
FROM numbered a JOIN numbered b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.place = a.place + 1
