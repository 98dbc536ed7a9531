WITH minutes AS ${stream_health},
breaches AS (
    SELECT 'lag_warning' AS rule_name, 5 AS needed, minute_start, mean_lag_s AS measure FROM minutes WHERE mean_lag_s > 60
    UNION ALL SELECT 'lag_critical', 1, minute_start, mean_lag_s FROM minutes WHERE mean_lag_s > 300
    UNION ALL SELECT 'error_warning', 10, minute_start, error_rate FROM minutes WHERE error_rate > 0.01
    UNION ALL SELECT 'error_critical', 1, minute_start, error_rate FROM minutes WHERE error_rate > 0.05
)
SELECT rule_name, min(minute_start) AS first_minute, count(*) AS minutes, max(measure) AS peak
FROM (SELECT *, epoch_us(minute_start) // 60000000 - row_number() OVER (PARTITION BY rule_name ORDER BY minute_start) AS run
      FROM breaches)
GROUP BY rule_name, needed, run HAVING count(*) >= needed
