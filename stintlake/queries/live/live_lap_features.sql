SELECT race_id, driver_id, lap,
       try_cast(regexp_extract(race_id, '^([0-9]+)_[0-9]+$', 1) AS BIGINT) AS season,
       try_cast(regexp_extract(race_id, '^[0-9]+_([0-9]+)$', 1) AS BIGINT) AS round,
       count(*) AS samples, min(sampled_at) AS first_sample_at, max(sampled_at) AS last_sample_at,
       avg(throttle) AS mean_throttle, stddev_samp(throttle) AS std_throttle, avg(speed) AS mean_speed, max(speed) AS max_speed,
       avg(brake::INT) AS mean_brake, stddev_samp(brake::INT) AS std_brake, count(*) FILTER (brake) AS brake_count
FROM ${_checked_messages} WHERE is_valid
GROUP BY race_id, driver_id, lap
