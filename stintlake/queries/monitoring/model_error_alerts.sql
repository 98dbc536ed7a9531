WITH errors AS (
    SELECT *, abs(predicted - actual) AS miss FROM ${_settled_answers} WHERE phase = 'live'
), scoped AS (
    SELECT *, 'race' AS scope, race_id::VARCHAR AS period FROM errors
    UNION ALL SELECT *, 'week', strftime(date_trunc('week', predicted_at), '%Y-%m-%d') FROM errors
), measured AS (
    SELECT model_name, model_version, scope, period, metric, count(*) AS n_samples,
           CASE model_name WHEN 'tire_degradation' THEN avg(miss) WHEN 'fuel_consumption' THEN sqrt(avg(miss * miss))
                           WHEN 'brake_bias' THEN avg((miss < 1)::INT) ELSE avg((miss = 0)::INT) END AS metric_value
    FROM scoped
    JOIN (VALUES ('tire_degradation', 'mae'), ('fuel_consumption', 'rmse'), ('brake_bias', 'accuracy'),
                 ('driving_style', 'accuracy')) watched(model_name, metric) USING (model_name)
    GROUP BY model_name, model_version, scope, period, metric
)
SELECT *, CASE WHEN metric = 'mae' AND metric_value > 100 OR metric = 'rmse' AND metric_value > 1 THEN 'critical'
               WHEN metric = 'mae' AND metric_value > 60 OR metric = 'rmse' AND metric_value > 0.7
                 OR model_name = 'brake_bias' AND metric_value < 0.9
                 OR model_name = 'driving_style' AND metric_value < 0.7 THEN 'warning'
               ELSE 'ok' END AS level,
       level = 'critical' AS retrain
FROM measured
