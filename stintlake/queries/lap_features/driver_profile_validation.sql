WITH racing AS (
    SELECT driver, season > 2022 AS is_later, avg(overtake_success) AS overtakes, stddev_samp(lap_time) AS spread,
           avg(lap_time) FILTER (gap < 1000) - avg(lap_time) FILTER (gap > 3000) AS slowdown
    FROM ${_gapped_laps} GROUP BY ALL
), throttles AS (
    SELECT driver, season > 2022 AS is_later, avg(throttle) AS throttle FROM ${_finite_samples} GROUP BY ALL
), observed AS (
    SELECT *, 0.007 * throttle + 0.3 * overtakes AS aggression FROM racing JOIN throttles USING (driver, is_later)
), compared AS (
    SELECT earlier.aggression, later.throttle, abs(earlier.slowdown - later.slowdown) AS slowdown_error,
           abs(earlier.spread - later.spread) / nullif(later.spread, 0) AS spread_error
    FROM observed earlier JOIN observed later USING (driver) WHERE later.is_later AND NOT earlier.is_later
), measured (measure, drivers, value, target) AS (
    SELECT 'aggression_correlation', count(*), if(count(*) > 1, corr(aggression, throttle), NULL), 0.7::DOUBLE FROM compared
    UNION ALL SELECT 'consistency_accuracy', count(spread_error), avg((spread_error < 0.05)::INT), 0.95 FROM compared
    UNION ALL SELECT 'pressure_mae_s', count(slowdown_error), avg(slowdown_error), 0.05 FROM compared
)
SELECT *, coalesce(if(measure = 'pressure_mae_s', value < target, value > target), false) AS passed FROM measured
