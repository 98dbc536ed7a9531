WITH driven AS (
    SELECT season, round, driver, lap_number,
           min(round(if(lap_time > 60 AND lap_time < 200, lap_time, NULL) * 1000)::BIGINT) AS lap_ms
    FROM session_laps WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT *, sum(usual_ms) OVER (PARTITION BY season, round ORDER BY lap_number) AS usual_so_far
    FROM (SELECT season, round, lap_number, floor(median(lap_ms))::BIGINT AS usual_ms FROM driven GROUP BY ALL)
), elapsed AS (
    SELECT season, round, driver, lap_number,
           (coalesce(usual_so_far, 0) + coalesce(sum(lap_ms - usual_ms) OVER own, 0))::BIGINT AS cum_time_ms
    FROM driven JOIN usual USING (season, round, lap_number)
    WINDOW own AS (PARTITION BY season, round, driver ORDER BY lap_number)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, round, lap_number ORDER BY cum_time_ms, driver) AS position
    FROM elapsed
), placed AS (
    SELECT * FROM ${clean_laps} JOIN ranked USING (season, round, driver, lap_number)
)
SELECT season, round, driver, lap_number, cum_time_ms, position,
       position - lead(position) OVER (PARTITION BY season, round, driver ORDER BY lap_number) AS position_change,
       coalesce(position_change >= 1, false)::BIGINT AS overtake_success,
       least(5, greatest(-5, coalesce(lap_time - lag(lap_time) OVER field, 1))) AS gap_ahead,
       coalesce(tyre_life - lag(tyre_life) OVER field, 0) AS tyre_delta,
       coalesce(mean_speed - lag(mean_speed) OVER field, 0) AS speed_delta
FROM placed
WINDOW field AS (PARTITION BY season, round, lap_number ORDER BY position)
