SELECT season, count(DISTINCT round) AS races_validated, count(DISTINCT (round, driver_id)) AS drivers_validated,
       count(*) AS strategies_validated, avg(-position_delta) AS mean_position_delta, avg(abs(position_delta)) AS mae_position,
       coalesce(sum(pit_timing_matches) / nullif(sum(pit_timing_total), 0), 0) AS pit_timing_accuracy,
       coalesce(sum(compound_matches) / nullif(sum(compound_total), 0), 0) AS compound_accuracy
FROM ${strategy_vs_actual} JOIN ${stop_accuracy} USING (strategy_id)
GROUP BY season
