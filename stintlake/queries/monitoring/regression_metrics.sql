WITH limits (model_name, tolerance) AS (VALUES ('tire_degradation', 50), ('fuel_consumption', 0.5), ('brake_bias', 1)),
answers AS (SELECT * FROM ${_settled_answers} JOIN limits USING (model_name)),
scoped AS (
    SELECT * REPLACE ('ALL' AS tire_compound), 'overall' AS scope FROM answers
    UNION ALL SELECT * REPLACE (upper(tire_compound) AS tire_compound), 'compound' FROM answers WHERE tire_compound IS NOT NULL
)
SELECT model_name, model_version, scope, tire_compound, count(*) AS n_samples, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - sum(error * error) / regr_sxx(actual, actual) END AS r2,
       100 * avg(abs(error / actual)) FILTER (actual <> 0) AS mape_pct,
       avg((abs(error) < tolerance)::INT) AS within_tolerance
FROM scoped GROUP BY ALL
