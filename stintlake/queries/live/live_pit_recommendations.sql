SELECT race_id, driver_id, prediction_id, lap_number, count(*) OVER car AS answers_seen,
       advice.* EXCLUDE (race_id, driver_id, prediction_id, lap_number)
FROM ${pit_recommendations} advice
JOIN (SELECT prediction_id, predicted_at FROM prediction_log WHERE phase = 'live') USING (prediction_id)
WINDOW car AS (PARTITION BY race_id, driver_id)
QUALIFY row_number() OVER (car ORDER BY lap_number DESC, predicted_at DESC, prediction_id DESC) = 1
