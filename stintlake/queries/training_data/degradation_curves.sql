SELECT if(tire_compound = 'INTERMEDIATE', 'INTER', tire_compound) AS tire_compound, tire_age_laps,
       avg(lap_time_delta) AS deg_mean_ms, stddev_samp(lap_time_delta) AS deg_std_ms, count(lap_time_delta) AS sample_count
FROM ${strategy_training_tables}
WHERE tire_compound IS NOT NULL AND tire_age_laps IS NOT NULL
GROUP BY 1, 2
