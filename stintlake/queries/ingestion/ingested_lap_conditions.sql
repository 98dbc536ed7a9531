WITH cells AS (
    SELECT season, round, session_type, dataset,
           list_transform(['Driver', 'LapNumber', 'LapTime', 'Time', 'TrackTemp', 'AirTemp', 'Rainfall'],
                          lambda name: nullif(fields[list_position(header, name)], '')) AS texts
    FROM ${_session_lines}
), typed AS MATERIALIZED (
    SELECT *, texts[1] AS driver,
           try_cast(regexp_extract(texts[2], '^([+-]?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS lap_number,
           list_transform(texts[3:4], lambda raw_value: ${_duration_seconds}) AS seconds,
           list_transform(texts[5:6], lambda text: try_cast(
               regexp_extract(text, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DOUBLE)) AS degrees,
           coalesce(lower(texts[7]) IN ('true', '1', '1.0'), false) AS wet
    FROM cells
), elapsed AS (
    SELECT *, sum(least_time) OVER (PARTITION BY season, round, session_type, driver ORDER BY lap_number) AS so_far
    FROM (SELECT season, round, session_type, driver, lap_number, min(seconds[1]) AS least_time
          FROM typed WHERE dataset = 'laps' AND lap_number IS NOT NULL GROUP BY ALL)
), laps AS (
    SELECT *, round(coalesce(seconds[2], so_far), 3) AS clock_s, row_number() OVER () AS lap_row
    FROM typed LEFT JOIN elapsed USING (season, round, session_type, driver, lap_number) WHERE dataset = 'laps'
), readings AS (
    SELECT *, round(seconds[2], 3) AS reading_s FROM typed WHERE dataset = 'weather' AND seconds[2] IS NOT NULL
)
SELECT season, round, session_type, l.driver, l.lap_number, l.seconds[1] AS lap_time, clock_s, reading_s,
       if(l.texts[5] IS NULL, r.degrees[1], l.degrees[1]) AS track_temp,
       if(l.texts[6] IS NULL, r.degrees[2], l.degrees[2]) AS air_temp,
       if(if(l.texts[7] IS NULL, r.wet, l.wet), 'wet', 'dry') AS weather, circuit_id
FROM laps l
LEFT JOIN readings r USING (season, round, session_type)
LEFT JOIN (SELECT season, round, min(circuit_id) AS circuit_id FROM ${json_race_results} GROUP BY ALL) USING (season, round)
QUALIFY row_number() OVER (PARTITION BY lap_row ORDER BY if(reading_s <= clock_s, reading_s, NULL) DESC NULLS LAST,
    reading_s, r.degrees[1] DESC NULLS LAST, r.degrees[2] DESC NULLS LAST, r.wet DESC) = 1
