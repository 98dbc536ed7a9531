SELECT season, round, driver_id, row_number() OVER (own ORDER BY penalty_ms, strategy_id) AS strategy_rank,
       strategy_id, penalty_ms, stops_made, count(*) OVER own AS candidates
FROM (SELECT season, round, driver_id, strategy_id, count(*) FILTER (stop_ms > 0) AS stops_made,
             sum(offset_ms + wear_ms * (lap_number - stint_start) + stop_ms)::BIGINT AS penalty_ms
      FROM ${_strategy_laps} GROUP BY ALL)
WINDOW own AS (PARTITION BY season, round, driver_id)
QUALIFY strategy_rank <= 3
