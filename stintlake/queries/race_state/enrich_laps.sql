SELECT l.season, l.round, l.driver_id, l.lap_number,
       s.compound AS tire_compound, coalesce(s.tyre_life, 0) AS tire_age_laps,
       if(isnan(s.sector1_time), NULL, s.sector1_time) AS sector1_time,
       if(isnan(s.sector2_time), NULL, s.sector2_time) AS sector2_time,
       if(isnan(s.sector3_time), NULL, s.sector3_time) AS sector3_time,
       if(isnan(s.track_temp), NULL, s.track_temp) AS track_temp,
       if(isnan(s.air_temp), NULL, s.air_temp) AS air_temp,
       CASE WHEN lower(s.rainfall) IN ('true', '1', '1.0') THEN 'wet' ELSE 'dry' END AS weather
FROM ${normalize_lap_times} l
LEFT JOIN drivers d ON d.driver_id = l.driver_id
LEFT JOIN (SELECT DISTINCT * FROM session_laps WHERE session_type = 'R') s
       ON s.season = l.season AND s.round = l.round AND s.lap_number = l.lap_number AND s.driver = d.code
