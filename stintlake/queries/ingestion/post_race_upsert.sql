WITH landed AS ${json_lap_timings}
SELECT season, round, driver_id, lap, position, lap_time, 'kept' AS origin
FROM laps_all ANTI JOIN landed USING (season, round)
UNION ALL SELECT *, 'replaced' FROM landed SEMI JOIN laps_all USING (season, round)
UNION ALL SELECT *, 'added' FROM landed ANTI JOIN laps_all USING (season, round)
