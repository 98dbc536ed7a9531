WITH answers AS (SELECT * FROM ${_settled_answers} WHERE model_name = 'pit_urgency' AND actual IN (0, 1)),
areas AS (
    SELECT model_version, phase, avg((sign(hit.predicted - miss.predicted) + 1) / 2) AS roc_auc
    FROM (SELECT * FROM answers WHERE actual = 1) hit JOIN (SELECT * FROM answers WHERE actual = 0) miss USING (model_version, phase)
    GROUP BY ALL
)
SELECT model_version, phase, count(*) AS n_samples, count(*) FILTER (actual = 1) AS positives, roc_auc,
       avg(abs(error)) AS mae, avg(((predicted > 0.5) = (actual = 1))::INT) AS accuracy
FROM answers LEFT JOIN areas USING (model_version, phase)
GROUP BY ALL
