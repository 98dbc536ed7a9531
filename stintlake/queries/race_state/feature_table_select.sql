WITH state AS ${race_state_vectors}
SELECT 'driver_race' AS request, * FROM state
QUALIFY rank() OVER (ORDER BY split_part(race_id, '_', 1)::BIGINT DESC, split_part(race_id, '_', 2)::BIGINT DESC, driver_id) = 1
UNION ALL SELECT 'one_season', * FROM state WHERE split_part(race_id, '_', 1) = '2024'
UNION ALL SELECT 'many_seasons', * FROM state WHERE split_part(race_id, '_', 1) IN ('2021', '2022', '2023')
