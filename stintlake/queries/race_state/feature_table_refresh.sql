SELECT race_id, count(*) AS row_count, count(DISTINCT driver_id) AS drivers,
       sum(last_lap_time_ms)::BIGINT AS total_lap_time_ms, sum(pit_stop_flag)::BIGINT AS pit_laps,
       (CASE WHEN split_part(race_id, '_', 1)::BIGINT <= 2022 THEN 1
             WHEN split_part(race_id, '_', 1) = '2024' THEN 3 ELSE 2 END)::BIGINT AS written_in_run
FROM ${race_state_vectors}
GROUP BY race_id
