SELECT DISTINCT season || '_' || round AS race_id, season, round,
       regexp_extract_all(driver, '''driverId'': ''([^'']*)''', 1)[1] AS driver_id,
       regexp_extract_all(constructor, '''constructorId'': ''([^'']*)''', 1)[1] AS constructor_id,
       circuit_id, grid, position, CASE WHEN isfinite(points) THEN points END AS points
FROM race_results
