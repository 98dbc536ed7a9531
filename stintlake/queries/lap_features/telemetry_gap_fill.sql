WITH instants AS (
    SELECT season, round, session_type, driver, lap_number, lap_seconds,
           unnest(['throttle', 'speed']) AS channel, unnest([avg(throttle), avg(speed)]) AS reading
    FROM ${_finite_samples}
    WHERE season + round + lap_number + lap_seconds IS NOT NULL AND session_type || driver IS NOT NULL
    GROUP BY season, round, session_type, driver, lap_number, lap_seconds
), known AS (
    SELECT *, CASE WHEN reading IS NOT NULL THEN {'moment': lap_seconds, 'reading': reading} END AS point FROM instants
), bounded AS (
    SELECT *, max(point) OVER (lap ORDER BY lap_seconds) AS earlier, min(point) OVER (lap ORDER BY lap_seconds DESC) AS later
    FROM known
    WINDOW lap AS (PARTITION BY season, round, session_type, driver, lap_number, channel)
), repaired AS (
    SELECT *, CASE WHEN reading IS NULL AND round((later.moment - earlier.moment) * 1000) < 1000
                   THEN earlier.reading + (later.reading - earlier.reading)
                        * (lap_seconds - earlier.moment) / (later.moment - earlier.moment) END AS estimate
    FROM bounded
)
SELECT season, round, session_type, driver, lap_number, lap_seconds,
       max(coalesce(reading, estimate)) FILTER (channel = 'throttle') AS throttle,
       max(coalesce(reading, estimate)) FILTER (channel = 'speed') AS speed,
       count(estimate) FILTER (channel = 'throttle') > 0 AS throttle_filled,
       count(estimate) FILTER (channel = 'speed') > 0 AS speed_filled
FROM repaired GROUP BY ALL
