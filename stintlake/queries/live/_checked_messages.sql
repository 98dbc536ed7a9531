-- Each live message once, with the columns that fail their rule.
SELECT *, errors = '' AS is_valid
FROM (
    SELECT DISTINCT *, concat_ws(',',
        if(race_id IS NULL, 'race_id', NULL),
        if(driver_id IS NULL, 'driver_id', NULL),
        if(lap >= 1, NULL, 'lap'),
        if(sampled_at IS NULL, 'sampled_at', NULL),
        if(speed BETWEEN 0 AND 400, NULL, 'speed'),
        if(throttle BETWEEN 0 AND 1, NULL, 'throttle'),
        if(brake IS NULL, 'brake', NULL),
        if(gear BETWEEN -1 AND 8, NULL, 'gear'),
        if(rpm BETWEEN 0 AND 20000, NULL, 'rpm')) AS errors
    FROM live_telemetry
)
