SELECT circuit_id, count(DISTINCT (season, round)) AS races,
       count(DISTINCT (season, round)) FILTER (is_sc_lap = 1) AS sc_races,
       sc_races / races AS race_probability,
       count(DISTINCT (season, round, lap_number)) FILTER (is_sc_lap = 1)
           / count(DISTINCT (season, round, lap_number)) AS lap_probability
FROM ${clean_laps} JOIN ${safety_car_laps} USING (season, round, driver, lap_number)
WHERE circuit_id IS NOT NULL
GROUP BY circuit_id
