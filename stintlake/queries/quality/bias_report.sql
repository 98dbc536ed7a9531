WITH laps AS (
    SELECT *, CASE WHEN isfinite(lap_time) THEN lap_time END AS seconds,
           19 - list_count([season, round, lap_number, stint, tyre_life])
              - list_count([session_type, driver, team, circuit_id, compound, rainfall])
              - list_count([fresh_tyre, is_accurate])
              - len(list_filter([lap_time, sector1_time, sector2_time, sector3_time, track_temp, air_temp],
                                lambda reading: NOT isnan(reading))) AS missing
    FROM ${_labelled_laps}
), slices AS (
    SELECT 'era' AS dimension, unnest(['pre-2010 (NA)', '2010-2013 (V8 KERS)', '2014+ (hybrid)']) AS slice
    UNION ALL SELECT 'team_tier', unnest(['top', 'mid', 'backmarker'])
    UNION ALL SELECT 'circuit_type', unnest(['street', 'mixed', 'permanent'])
    UNION ALL SELECT 'weather', unnest(['wet', 'dry'])
), measured AS (
    SELECT dimension, slice, count(missing) AS row_count, sum(missing) AS missing_cells,
           avg(seconds) AS mean_lap_time_s, stddev_samp(seconds) AS std_lap_time_s,
           (SELECT count(*) FROM laps) AS all_rows
    FROM slices LEFT JOIN (SELECT *, unnest([era, team_tier, circuit_type, weather]) AS slice FROM laps) USING (slice)
    GROUP BY dimension, slice
)
SELECT dimension, slice, row_count,
       CASE WHEN row_count > 0 THEN floor(1000 * row_count / all_rows + 0.5) / 10 ELSE 0 END AS representation_pct,
       floor(1000 * missing_cells / (19 * row_count) + 0.5) / 10 AS missing_pct,
       mean_lap_time_s, std_lap_time_s,
       CASE WHEN row_count = 0 THEN 'absent' WHEN representation_pct < 5 THEN 'underrepresented' END AS finding,
       coalesce(missing_pct > 20, false) AS high_missing
FROM measured
