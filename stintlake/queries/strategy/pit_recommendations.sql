WITH decided AS (
    SELECT *, CASE WHEN isfinite(predicted) AND predicted > 0.5 THEN 'urgent' WHEN isfinite(predicted) THEN 'calm'
                   WHEN lap_number < 30 THEN 'early' ELSE 'late' END AS situation
    FROM prediction_log WHERE model_name = 'pit_urgency' AND lap_number IS NOT NULL
)
SELECT prediction_id, race_id, driver_id, lap_number,
       if(situation IN ('urgent', 'late'), 'PIT_SOON', 'CONTINUE') AS recommended_action,
       CASE situation WHEN 'urgent' THEN lap_number + 1 WHEN 'early' THEN 30 END AS pit_window_start,
       CASE situation WHEN 'urgent' THEN lap_number + 5 WHEN 'early' THEN 35 END AS pit_window_end,
       if(tire_compound = 'MEDIUM', 'HARD', 'SOFT') AS target_compound, 'BALANCED' AS driving_mode, 52.5::DOUBLE AS brake_bias,
       if(isfinite(predicted), 2 * abs(predicted - 0.5), 0.87) AS confidence,
       if(isfinite(predicted), 'ml_model', 'rule_based_fallback') AS model_source
FROM decided
