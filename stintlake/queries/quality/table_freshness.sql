WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS check_day),
raced AS (
    SELECT race_date[1:10] AS day_text, count(*) AS lap_rows, count(lap_time_ms) / count(*) AS completeness
    FROM lap_features JOIN races USING (race_id) GROUP BY ALL
), measured AS (
    SELECT check_day, coalesce(lap_rows, 0) AS lap_rows, coalesce(completeness, 1) AS completeness,
           coalesce((epoch_us((check_day + 1)::TIMESTAMP)
                     - (SELECT epoch_us(max(ingested_at)) FROM lap_features WHERE ingested_at < check_day + 1)) / 3.6e9, 0) AS age_hours
    FROM days LEFT JOIN raced ON day_text = check_day::VARCHAR
)
SELECT check_day, lap_rows, completeness,
       CASE WHEN completeness < 0.90 THEN 'critical' WHEN completeness < 0.95 THEN 'warning' ELSE 'ok' END AS completeness_level,
       age_hours, CASE WHEN age_hours > 120 THEN 'critical' WHEN age_hours > 48 THEN 'warning' ELSE 'ok' END AS freshness_level
FROM measured
