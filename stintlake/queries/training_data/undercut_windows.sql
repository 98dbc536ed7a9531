SELECT race_id, driver_id, lap_number, position,
       lead(position, 2) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number) AS position_after,
       position - position_after AS position_gain
FROM ${lap_race_extract}
QUALIFY pit_stop_flag = 1
