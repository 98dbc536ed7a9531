WITH plans AS (SELECT strategy_id, season || '_' || round AS race_id, driver_id FROM ${_valid_strategies}),
pairs AS (
    SELECT strategy_id, planned.stop_index, abs(planned.pit_lap - made.pit_lap) <= 2 AS timely,
           planned.stop_index = made.stop_index AS same_place,
           regexp_replace(planned.compound, '^INTER$', 'INTERMEDIATE')
               = regexp_replace(upper(made.compound), '^INTER$', 'INTERMEDIATE') AS same_compound
    FROM plans
    LEFT JOIN ${_planned_stops} planned USING (strategy_id)
    LEFT JOIN ${actual_strategies} made USING (race_id, driver_id)
)
SELECT strategy_id, count(DISTINCT stop_index) FILTER (timely) AS pit_timing_matches,
       count(DISTINCT stop_index) AS pit_timing_total,
       count(*) FILTER (same_place AND same_compound) AS compound_matches, count(*) FILTER (same_place) AS compound_total
FROM pairs GROUP BY strategy_id
