WITH entries AS (
    SELECT season, round, unnest(json_extract(race, '$.PitStops[*]')) AS entry
    FROM ${_race_pages} WHERE dataset = 'pit_stops'
)
SELECT DISTINCT season, round,
       entry ->> '$.driverId' AS driver_id,
       try_cast(regexp_extract(entry ->> '$.stop', '^[0-9]+$') AS BIGINT) AS stop,
       try_cast(regexp_extract(entry ->> '$.lap', '^[0-9]+$') AS BIGINT) AS lap,
       entry ->> '$.time' AS clock_time,
       entry ->> '$.duration' AS duration
FROM entries
