WITH entries AS (
    SELECT season, round, unnest(json_extract(race, '$.QualifyingResults[*]')) AS entry
    FROM ${_race_pages} WHERE dataset = 'qualifying'
), timed AS (
    SELECT *, list_transform([entry ->> '$.Q1', entry ->> '$.Q2', entry ->> '$.Q3'],
                             lambda time_text: ${_time_text_ms}) AS segments
    FROM entries
)
SELECT DISTINCT season, round,
       entry ->> '$.Driver.driverId' AS driver_id,
       entry ->> '$.Constructor.constructorId' AS constructor_id,
       try_cast(regexp_extract(entry ->> '$.position', '^[0-9]+$') AS BIGINT) AS position,
       segments[1] AS q1_ms, segments[2] AS q2_ms, segments[3] AS q3_ms
FROM timed
