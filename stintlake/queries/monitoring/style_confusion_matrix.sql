WITH answers AS (
    SELECT * FROM prediction_log WHERE model_name = 'driving_style' AND predicted IN (0, 1, 2) AND actual IN (0, 1, 2)
), cells AS (
    SELECT model_version, cell // 3 AS actual, cell % 3 AS predicted
    FROM (SELECT DISTINCT model_version, unnest(range(9)) AS cell FROM answers)
), counted AS (
    SELECT cells.*, count(prediction_id) AS laps FROM cells LEFT JOIN answers USING (model_version, actual, predicted) GROUP BY ALL
)
SELECT model_version, ['CONSERVE', 'BALANCED', 'PUSH'][actual + 1] AS actual_class,
       ['CONSERVE', 'BALANCED', 'PUSH'][predicted + 1] AS predicted_class, laps,
       laps / nullif(sum(laps) OVER (PARTITION BY model_version, actual), 0) AS share_of_actual,
       laps / nullif(sum(laps) OVER (PARTITION BY model_version, predicted), 0) AS share_of_predicted,
       sum(if(actual = predicted, laps, 0)) OVER whole / sum(laps) OVER whole AS accuracy
FROM counted
WINDOW whole AS (PARTITION BY model_version)
