-- The distinct results with a grid slot and a real finishing position.
SELECT DISTINCT season, round, driver_id, position, grid, constructor_id, circuit_id
FROM ${conform_results}
WHERE grid > 0 AND position BETWEEN 1 AND 20
