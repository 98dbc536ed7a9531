WITH elapsed AS (
    SELECT season, round, driver_id, lap_number,
           CASE WHEN lap_time_ms IS NOT NULL THEN
               sum(lap_time_ms) OVER (PARTITION BY season, round, driver_id ORDER BY lap_number)::BIGINT END AS cum_time_ms
    FROM ${normalize_lap_times}
)
SELECT *,
       (cum_time_ms - min(cum_time_ms) OVER field) / 1000 AS gap_to_leader,
       (cum_time_ms - lag(cum_time_ms) OVER (field ORDER BY cum_time_ms NULLS LAST, driver_id)) / 1000 AS gap_to_ahead
FROM elapsed
WINDOW field AS (PARTITION BY season, round, lap_number)
