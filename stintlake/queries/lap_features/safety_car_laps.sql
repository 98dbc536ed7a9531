WITH laps AS ${clean_laps}
SELECT season, round, driver, lap_number,
       (lap_median > 1.2::DOUBLE * race_median)::BIGINT AS is_sc_lap,
       position - lead(position, 5) OVER own AS sc_position_change,
       coalesce(is_sc_lap = 1 AND stint > lag(stint) OVER own, false)::BIGINT AS pitted_under_sc
FROM laps
JOIN ${positions_and_overtakes} USING (season, round, driver, lap_number)
JOIN (SELECT season, round, lap_number, median(lap_time) AS lap_median FROM laps GROUP BY ALL) USING (season, round, lap_number)
JOIN (SELECT season, round, median(lap_time) AS race_median FROM laps GROUP BY ALL) USING (season, round)
WINDOW own AS (PARTITION BY season, round, driver ORDER BY lap_number)
