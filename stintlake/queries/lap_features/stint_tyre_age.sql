SELECT season, round, session_type, driver, lap_number, stint, tyre_life,
       CASE WHEN stint IS NOT NULL THEN
           row_number() OVER (PARTITION BY season, round, session_type, driver, stint ORDER BY lap_number) END AS tire_age,
       tyre_life - tire_age AS extra_life
FROM (SELECT DISTINCT * FROM session_laps WHERE driver IS NOT NULL AND lap_number IS NOT NULL)
