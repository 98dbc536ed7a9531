WITH parsed AS (
    SELECT season, round, driver_id, lap AS lap_number, position, ${_time_text_ms} AS lap_time_ms
    FROM (SELECT *, lap_time AS time_text FROM laps_all)
    WHERE driver_id IS NOT NULL
)
SELECT * FROM parsed
QUALIFY row_number() OVER (PARTITION BY season, round, driver_id, lap_number
                           ORDER BY lap_time_ms NULLS LAST, position NULLS LAST) = 1
