-- One row per stop of a valid strategy.
SELECT strategy_id, stop.pit_lap, upper(coalesce(stop.compound, '')) AS compound,
       row_number() OVER (PARTITION BY strategy_id ORDER BY stop.pit_lap) AS stop_index
FROM (SELECT strategy_id, unnest(stops) AS stop FROM ${_valid_strategies})
