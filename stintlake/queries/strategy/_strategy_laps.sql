-- Every lap of every scorable strategy, with the terms of its cost in milliseconds.
WITH paced AS (SELECT * FROM ${normalize_lap_times} WHERE lap_time_ms > 0 AND lap_number > 0),
driven AS (
    SELECT strategy_id, season, round, driver_id, mean_ms, unnest(range(1, last_lap + 1)) AS lap_number
    FROM ${_valid_strategies}
    JOIN (SELECT season, round, driver_id, max(lap_number) AS last_lap, avg(lap_time_ms) AS mean_ms FROM paced GROUP BY ALL)
        USING (season, round, driver_id)
), shod AS (
    SELECT strategy_id, season, round, driver_id, lap_number, coalesce(lap_time_ms, mean_ms) AS own_ms,
           coalesce(last_value(fitted IGNORE NULLS) OVER so_far, 'SOFT') AS compound,
           if(pit_lap IS NULL, 0, 25000) AS stop_ms,
           coalesce(max(pit_lap) OVER so_far, 1) AS stint_start,
           coalesce(max(pit_lap) OVER (PARTITION BY strategy_id), 1) AS last_stint_start
    FROM driven
    LEFT JOIN paced USING (season, round, driver_id, lap_number)
    LEFT JOIN (SELECT strategy_id, pit_lap AS lap_number, pit_lap, compound AS fitted FROM ${_planned_stops})
        USING (strategy_id, lap_number)
    WINDOW so_far AS (PARTITION BY strategy_id ORDER BY lap_number)
), tyres (compound, offset_ms, wear_ms) AS (
    VALUES ('SOFT', 0, 80), ('MEDIUM', 400, 50), ('HARD', 800, 30), ('INTER', 1500, 60), ('INTERMEDIATE', 1500, 60), ('WET', 2500, 40)
)
SELECT shod.*, coalesce(offset_ms, 0) AS offset_ms, coalesce(wear_ms, 50) AS wear_ms
FROM shod LEFT JOIN tyres USING (compound)
