WITH exported AS MATERIALIZED (
    SELECT ${_export_table} AS table_name,
           list_transform(['season', 'round', 'lap', 'position', 'LapNumber', 'TyreLife'], lambda name: try_cast(
               regexp_extract(fields[list_position(header, name)], '^([+-]?[0-9]+)(\.0+)?$', 1) AS BIGINT)) AS numbers,
           list_transform(['driverId', 'time', 'code', 'session_type', 'Driver', 'Compound', 'Rainfall'],
                          lambda name: nullif(fields[list_position(header, name)], '')) AS texts,
           list_transform(list_transform(['Sector1Time', 'Sector2Time', 'Sector3Time', 'TrackTemp', 'AirTemp'],
                                         lambda name: fields[list_position(header, name)]),
                          lambda raw_value: ${_duration_seconds}) AS measures
    FROM ${_csv_lines} WHERE is_data
), laps_all AS (
    SELECT numbers[1] AS season, numbers[2] AS round, texts[1] AS driver_id, numbers[3] AS lap,
           numbers[4] AS position, texts[2] AS lap_time
    FROM exported WHERE table_name = 'laps_all' AND list_count(numbers[1:3]) = 3
), pit_stops AS (
    SELECT numbers[1] AS season, numbers[2] AS round, texts[1] AS driver_id, numbers[3] AS lap
    FROM exported WHERE table_name = 'pit_stops'
), drivers AS (
    SELECT texts[1] AS driver_id, min(texts[3]) AS code FROM exported WHERE table_name = 'drivers' GROUP BY ALL
), session_laps AS (
    SELECT * FROM (
        SELECT DISTINCT numbers[1] AS season, numbers[2] AS round, coalesce(texts[4], 'R') AS session_type,
               texts[5] AS driver, numbers[5] AS lap_number, texts[6] AS compound, numbers[6] AS tyre_life,
               measures[1] AS sector1_time, measures[2] AS sector2_time, measures[3] AS sector3_time,
               measures[4] AS track_temp, measures[5] AS air_temp, texts[7] AS rainfall
        FROM exported WHERE table_name = 'telemetry_laps_all')
    QUALIFY count(*) OVER (PARTITION BY season, round, session_type, driver, lap_number) = 1
)
SELECT * FROM ${race_state_vectors}
