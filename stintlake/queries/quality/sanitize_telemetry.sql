WITH split AS (
    SELECT season, round, lap_number, n_gear, drs, brake, [session_type, driver, sample_source] AS texts,
           list_transform([lap_seconds, rpm, speed, throttle, distance, x, y, z],
                          lambda reading: if(isnan(reading), NULL, reading)) AS readings
    FROM telemetry_all
), tidy AS (
    SELECT *, list_transform(texts, lambda padded: nullif(regexp_replace(
               padded, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '')) AS bare
    FROM split
    WHERE list_count(texts) + list_count(readings) + list_count([season, round, lap_number, n_gear, drs, brake::INT]) > 0
)
SELECT DISTINCT season, round, bare[1] AS session_type, bare[2] AS driver, lap_number, readings[1] AS lap_seconds,
       readings[2] AS rpm, readings[3] AS speed, n_gear, readings[4] AS throttle, brake, drs, bare[3] AS sample_source,
       readings[5] AS distance, readings[6] AS x, readings[7] AS y, readings[8] AS z
FROM tidy
