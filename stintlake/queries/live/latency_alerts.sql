WITH minutes AS (
    SELECT date_trunc('minute', predicted_at) AS minute_start, count(*) AS requests,
           list(latency_ms ORDER BY latency_ms) AS latencies
    FROM prediction_log WHERE phase = 'live' AND latency_ms IS NOT NULL GROUP BY ALL
), breaches AS (
    SELECT rule_name, needed, minute_start, requests, latencies[(requests * share + 99) // 100] AS measure
    FROM minutes, (VALUES ('p99_page', 99, 600, 5), ('p99_rollback', 99, 800, 2), ('p50_investigate', 50, 300, 10),
                          ('max_log', 100, 5000, 1)) rules(rule_name, share, limit_ms, needed)
    WHERE measure > limit_ms
)
SELECT rule_name, min(minute_start) AS first_minute, count(*) AS minutes, sum(requests)::BIGINT AS requests,
       max(measure) AS peak_ms, count(*) >= needed AS fired
FROM (SELECT *, epoch_us(minute_start) // 60000000 - row_number() OVER (PARTITION BY rule_name ORDER BY minute_start) AS run
      FROM breaches)
GROUP BY rule_name, needed, run
