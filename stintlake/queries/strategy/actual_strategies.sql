SELECT race_id, driver_id, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap_number) AS stop_index,
       lap_number AS pit_lap, coalesce(tire_compound, '') AS compound, coalesce(following, '') AS next_compound
FROM (SELECT *, lead(tire_compound) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number) AS following
      FROM ${race_state_vectors})
WHERE pit_stop_flag = 1
