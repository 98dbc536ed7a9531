SELECT *, lap_time_ms - lag(lap_time_ms) OVER own AS lap_time_delta,
       gap_to_car_ahead_ms - lag(gap_to_car_ahead_ms) OVER own AS gap_delta,
       if(tire_compound = 'SOFT', 1, 0)::BIGINT AS compound_soft,
       if(tire_compound = 'MEDIUM', 1, 0)::BIGINT AS compound_medium,
       if(tire_compound = 'HARD', 1, 0)::BIGINT AS compound_hard,
       if(tire_compound IN ('INTER', 'INTERMEDIATE'), 1, 0)::BIGINT AS compound_inter,
       if(tire_compound = 'WET', 1, 0)::BIGINT AS compound_wet
FROM ${lap_race_extract}
WINDOW own AS (PARTITION BY race_id, driver_id ORDER BY lap_number)
