WITH samples AS (SELECT * FROM telemetry_all WHERE session_type = 'R' AND isfinite(lap_seconds)),
braking AS (
    SELECT season, round, driver, lap_number, count(*) AS applications
    FROM (SELECT * FROM samples WHERE brake IS NOT NULL
          QUALIFY brake AND NOT lag(brake) OVER (PARTITION BY season, round, driver, lap_number ORDER BY lap_seconds, brake))
    GROUP BY ALL
), shifting AS (
    SELECT season, round, driver, lap_number, count(*) AS shifts
    FROM (SELECT * FROM samples WHERE n_gear IS NOT NULL
          QUALIFY n_gear <> lag(n_gear) OVER (PARTITION BY season, round, driver, lap_number ORDER BY lap_seconds, n_gear))
    GROUP BY ALL
)
SELECT season, round, driver, lap_number,
       CASE WHEN stint IS NOT NULL
            THEN lap_number - min(lap_number) OVER (PARTITION BY season, round, driver, stint) END AS tire_age,
       track_temp / 50 AS track_temp_normalized,
       list_position(['SOFT', 'MEDIUM', 'HARD'], compound)::BIGINT AS compound_encoded,
       mean_throttle AS throttle_avg, mean_speed AS speed_avg,
       list_position(['street', 'mixed', 'permanent'], ${_circuit_type})::BIGINT AS circuit_type_encoded,
       coalesce(applications, 0) AS braking_frequency, 15::BIGINT AS corner_count,
       std_throttle AS aggression_score, 1 / (1 + coalesce(shifts, 0)) AS smoothness_score
FROM ${clean_laps}
LEFT JOIN braking USING (season, round, driver, lap_number)
LEFT JOIN shifting USING (season, round, driver, lap_number)
