WITH laps AS MATERIALIZED (
    SELECT *, coalesce(stopped, 0)::BIGINT AS pit_stop_flag
    FROM ${normalize_lap_times}
    LEFT JOIN (SELECT DISTINCT season, round, driver_id, lap AS lap_number, 1 AS stopped FROM pit_stops)
        USING (season, round, driver_id, lap_number)
)
SELECT season || '_' || round AS race_id, driver_id, lap_number, position, gap_to_leader, gap_to_ahead,
       tire_compound, tire_age_laps,
       sum(pit_stop_flag) OVER (own ORDER BY lap_number)::BIGINT AS pit_stops_count,
       110 * greatest(0, 1 - (lap_number - 1) / greatest(1, max(lap_number) OVER own)) AS fuel_remaining_kg,
       track_temp, air_temp, weather, lap_time_ms AS last_lap_time_ms,
       CASE WHEN lap_time_ms IS NOT NULL THEN min(lap_time_ms) OVER (own ORDER BY lap_number) END AS best_lap_time_ms,
       sector1_time, sector2_time, sector3_time, pit_stop_flag
FROM laps
LEFT JOIN ${race_gaps} USING (season, round, driver_id, lap_number)
LEFT JOIN ${enrich_laps} USING (season, round, driver_id, lap_number)
WINDOW own AS (PARTITION BY season, round, driver_id)
