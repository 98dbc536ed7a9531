SELECT race_id, driver_id, lap_number AS as_of_lap, coalesce(window_start, 25) AS window_start,
       coalesce(window_end, 35) AS window_end, coalesce(recommended_compound, 'HARD') AS recommended_compound
FROM (SELECT DISTINCT season || '_' || round AS race_id, driver_id FROM strategies)
LEFT JOIN (SELECT * FROM ${pit_windows} WHERE is_latest) USING (race_id, driver_id)
