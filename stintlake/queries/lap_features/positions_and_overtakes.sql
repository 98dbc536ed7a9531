WITH elapsed AS (
    SELECT *, sum(round(lap_time * 1000)::BIGINT) OVER (PARTITION BY season, round, driver ORDER BY lap_number)::BIGINT AS cum_time_ms
    FROM ${clean_laps}
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY season, round, lap_number ORDER BY cum_time_ms, driver) AS position FROM elapsed
)
SELECT season, round, driver, lap_number, cum_time_ms, position,
       position - lead(position) OVER (PARTITION BY season, round, driver ORDER BY lap_number) AS position_change,
       coalesce(position_change >= 1, false)::BIGINT AS overtake_success,
       least(5, greatest(-5, coalesce(lap_time - lag(lap_time) OVER field, 1))) AS gap_ahead,
       coalesce(tyre_life - lag(tyre_life) OVER field, 0) AS tyre_delta,
       coalesce(mean_speed - lag(mean_speed) OVER field, 0) AS speed_delta
FROM placed
WINDOW field AS (PARTITION BY season, round, lap_number ORDER BY driver)
