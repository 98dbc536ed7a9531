WITH lines AS (
    SELECT *, fields[list_position(header, CASE WHEN dataset = 'laps' THEN 'LapTime' ELSE 'Time' END)] AS raw_value
    FROM ${_session_lines}
), timed AS (
    SELECT *, ${_duration_seconds} AS seconds FROM lines
)
SELECT season, round, session_type, dataset,
       count(*) AS row_count, count(seconds) AS timed_rows, sum(seconds) AS total_seconds
FROM timed GROUP BY ALL
