SELECT date_trunc('minute', published_at) AS minute_start, count(*) AS messages, count(*) / 60 AS per_second,
       count(*) FILTER (NOT is_valid) AS failed, failed / count(*) AS error_rate,
       avg(lag_us) / 1e6 AS mean_lag_s, max(lag_us) / 1e6 AS max_lag_s
FROM (SELECT *, epoch_us(published_at) - epoch_us(sampled_at) AS lag_us FROM ${_checked_messages})
GROUP BY minute_start
