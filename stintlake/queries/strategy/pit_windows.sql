WITH laps AS (
    SELECT *, upper(tire_compound) AS compound, max(lap_number) OVER (PARTITION BY race_id) AS race_laps,
           greatest(0, CASE WHEN compound IN ('SOFT', 'WET') THEN 20 WHEN compound IN ('INTER', 'INTERMEDIATE') THEN 25
                            WHEN compound = 'HARD' THEN 45 ELSE 30 END - tire_age_laps) AS life
    FROM ${race_state_vectors}
)
SELECT race_id, driver_id, lap_number, lap_number = max(lap_number) OVER (PARTITION BY race_id, driver_id) AS is_latest,
       lap_number + greatest(1, floor(0.85 * life))::BIGINT AS window_start,
       greatest(window_start + 2, least(race_laps - 5, lap_number + floor(1.1 * life)::BIGINT)) AS window_end,
       CASE WHEN pit_stops_count = 0 AND race_laps - lap_number > 30 THEN if(compound = 'SOFT', 'MEDIUM', 'HARD')
            WHEN race_laps - lap_number <= 15 THEN 'SOFT'
            WHEN pit_stops_count > 0 THEN 'HARD' ELSE 'MEDIUM' END AS recommended_compound
FROM laps
