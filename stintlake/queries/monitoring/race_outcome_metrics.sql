WITH latest AS (
    SELECT * FROM ${_settled_answers} WHERE model_name = 'race_outcome'
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY predicted_at DESC, prediction_id DESC) = 1
), ranked AS (
    SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY predicted, driver_id) AS forecast,
           row_number() OVER (PARTITION BY race_id ORDER BY actual, driver_id) AS finish
    FROM latest
), rated AS (
    SELECT race_id, count(*) AS drivers, count(*) FILTER (forecast <= 3 AND finish <= 3) / 3 AS podium_accuracy,
           count(*) FILTER (forecast = 1 AND finish = 1) AS winner_correct,
           CASE WHEN count(*) > 1 THEN corr(forecast, finish) END AS spearman
    FROM ranked GROUP BY race_id
)
SELECT *, avg(podium_accuracy) OVER () AS overall_podium_accuracy, avg(winner_correct) OVER () AS overall_winner_accuracy,
       avg(spearman) OVER () AS overall_spearman
FROM rated
