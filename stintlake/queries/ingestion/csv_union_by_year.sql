WITH picked AS (
    SELECT file_path,
           list_transform(['season', 'round', 'lap', 'position'], lambda name: try_cast(
               regexp_extract(fields[list_position(header, name)], '^([+-]?[0-9]+)(\.0+)?$', 1) AS BIGINT)) AS numbers,
           list_transform(['driverId', 'time', 'raceName'],
                          lambda name: nullif(fields[list_position(header, name)], '')) AS texts
    FROM ${_csv_lines}
    WHERE is_data AND regexp_full_match(file_path, 'export/[^/]+/laps_[0-9]{4}\.csv')
)
SELECT split_part(file_path, '/', 2) AS batch, file_path[-8:-5]::BIGINT AS file_year,
       numbers[1] AS season, numbers[2] AS round, texts[1] AS driver_id, numbers[3] AS lap,
       numbers[4] AS position, texts[2] AS lap_time, texts[3] AS race_name
FROM picked
