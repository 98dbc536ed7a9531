WITH entries AS (
    SELECT season, round, race, unnest(json_extract(race, '$.Results[*]')) AS entry
    FROM ${_race_pages} WHERE dataset = 'results'
)
SELECT DISTINCT season, round,
       race ->> '$.raceName' AS race_name,
       race ->> '$.Circuit.circuitId' AS circuit_id,
       entry ->> '$.Driver.driverId' AS driver_id,
       entry ->> '$.Constructor.constructorId' AS constructor_id,
       try_cast(regexp_extract(entry ->> '$.number', '^[0-9]+$') AS BIGINT) AS car_number,
       try_cast(regexp_extract(entry ->> '$.position', '^[0-9]+$') AS BIGINT) AS position,
       try_cast(regexp_extract(entry ->> '$.grid', '^[0-9]+$') AS BIGINT) AS grid,
       try_cast(regexp_extract(entry ->> '$.laps', '^[0-9]+$') AS BIGINT) AS laps,
       try_cast(regexp_extract(entry ->> '$.points', '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS points,
       entry ->> '$.status' AS status
FROM entries
