SELECT race_id, driver_id, lap_number,
       unnest(generate_series(1, if(upper(tire_compound) IN ('INTERMEDIATE', 'INTER', 'WET'), 5, 1))) AS copy_no,
       year, tire_compound, lap_time_ms, if(year < 2014, 3, 1)::BIGINT AS sample_weight
FROM ${lap_race_extract}
WHERE year >= 1996
