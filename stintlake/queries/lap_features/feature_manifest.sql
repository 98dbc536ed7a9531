WITH tasks (task, feature_table, target, features) AS (
    VALUES ('tire_degradation', 'lap_training_table', 'lap_time_delta',
            'tyre_life,compound_soft,compound_medium,compound_hard,fuel_load_pct,mean_throttle,mean_speed,lap_number,stint'),
           ('fuel_consumption', 'lap_training_table', 'fuel_consumed',
            'mean_throttle,std_throttle,mean_speed,max_speed,lap_time,lap_number'),
           ('driving_style', 'lap_training_table', 'driving_style',
            'mean_throttle,std_throttle,mean_brake,std_brake,mean_speed,max_speed'),
           ('pit_window', 'lap_training_table', 'laps_to_pit',
            'tyre_life,compound_soft,compound_medium,compound_hard,lap_time_delta,deg_rate_roll3,'
            || 'lap_number,laps_remaining,stint,fuel_load_pct'),
           ('overtake', 'lap_training_table', 'overtake_success',
            'gap_ahead,tyre_delta,speed_delta,tyre_life,mean_throttle,mean_speed,lap_number'),
           ('safety_car', 'lap_training_table', 'sc_position_change',
            'lap_number,position,tyre_life,compound_soft,compound_medium,compound_hard,'
            || 'fuel_load_pct,laps_remaining,pitted_under_sc'),
           ('race_outcome', 'result_training_table', 'position',
            'grid,driver_encoded,constructor_encoded,circuit_encoded,season,driver_avg_finish,constructor_avg_finish')
), contents AS (
    SELECT 'lap_training_table' AS feature_table, count(*) AS row_count,
           count(sc_position_change) AS with_horizon, list(DISTINCT season) AS seasons
    FROM ${safety_car_laps}
    UNION ALL SELECT 'result_training_table', count(*), NULL, list(DISTINCT season) FROM ${_classified_results}
)
SELECT task, feature_table, target, features, row_count,
       CASE WHEN task = 'safety_car' THEN with_horizon ELSE row_count END AS labelled_rows,
       coalesce(array_to_string(list_sort(seasons), ','), '') AS seasons
FROM tasks JOIN contents USING (feature_table)
