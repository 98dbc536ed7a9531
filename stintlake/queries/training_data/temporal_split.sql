SELECT race_id, driver_id, lap_number, year,
       CASE WHEN year <= 2022 THEN 'train' WHEN year = 2023 THEN 'validation' ELSE 'test' END AS split,
       year = max(year) OVER () AS is_holdout
FROM ${lap_race_extract}
