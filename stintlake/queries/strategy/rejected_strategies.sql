SELECT strategy_id, season, round, driver_id,
       CASE WHEN stops IS NULL THEN 'no_plan'
            WHEN list_count(pit_laps) < len(stops) THEN 'missing_pit_lap'
            WHEN list_min(pit_laps) <= 0 THEN 'non_positive_pit_lap'
            WHEN list_unique(pit_laps) < len(stops) THEN 'repeated_pit_lap'
            ELSE 'no_timed_laps' END AS reason
FROM (SELECT *, list_transform(stops, lambda stop: stop.pit_lap) AS pit_laps FROM strategies)
ANTI JOIN ${strategy_lap_costs} USING (strategy_id)
