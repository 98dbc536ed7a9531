WITH ingested AS (
    SELECT count(*) AS laps, count(*) - count(driver_id) AS without_driver,
           count(DISTINCT (season, round, driver_id, lap)) FILTER (lap IS NOT NULL) AS vectors,
           CASE WHEN without_driver > 0 THEN 'skipped' ELSE 'ok' END AS later
    FROM ${json_lap_timings}
)
SELECT 'ingest_history' AS stage, 'ok' AS status, coalesce(sum(row_count), 0)::BIGINT AS row_count FROM ${history_ingest}
UNION ALL SELECT 'ingest_sessions', 'ok', coalesce(sum(row_count), 0)::BIGINT FROM ${session_ingest}
UNION ALL SELECT 'convert', 'ok', coalesce(sum(row_count), 0)::BIGINT FROM ${csv_to_parquet}
UNION ALL SELECT 'detect_anomalies', CASE WHEN without_driver > 0 THEN 'failed' ELSE 'ok' END, without_driver FROM ingested
UNION ALL SELECT 'build_features', later, CASE WHEN later = 'ok' THEN vectors END FROM ingested
UNION ALL SELECT 'bias_analysis', later, CASE WHEN later = 'ok' THEN laps END FROM ingested
