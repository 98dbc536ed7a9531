SELECT season || '_' || round AS race_id, season, round, count(*) AS lap_rows, season >= 2018 AS telemetry_expected
FROM laps_all ANTI JOIN telemetry_all USING (season, round)
GROUP BY season, round
