SELECT *, race_rows >= min_races AND lap_rows > 0 AS passed, telemetry_rows > 0 AS telemetry_available
FROM (SELECT (SELECT count(*) FROM races) AS race_rows, (SELECT count(*) FROM lap_features) AS lap_rows,
             (SELECT count(*) FROM telemetry_all) AS telemetry_rows, (SELECT count(*) FROM drivers) AS driver_rows,
             500::BIGINT AS min_races)
