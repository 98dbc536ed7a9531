WITH laps AS (
    SELECT season, round, unnest(json_extract(race, '$.Laps[*]')) AS page_lap
    FROM ${_race_pages} WHERE dataset = 'laps'
), timings AS (
    SELECT season, round, page_lap ->> '$.number' AS number, unnest(json_extract(page_lap, '$.Timings[*]')) AS timing
    FROM laps
)
SELECT DISTINCT season, round,
       timing ->> '$.driverId' AS driver_id,
       try_cast(regexp_extract(number, '^[0-9]+$') AS BIGINT) AS lap,
       try_cast(regexp_extract(timing ->> '$.position', '^[0-9]+$') AS BIGINT) AS position,
       timing ->> '$.time' AS lap_time
FROM timings
