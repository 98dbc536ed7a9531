WITH answers AS ${_settled_answers}
SELECT *, coalesce(live_mae > 1.1 * validation_mae, false) AS drifted
FROM (SELECT model_name, model_version, date_trunc('week', predicted_at)::DATE AS week_start,
             count(*) AS n_samples, avg(abs(error)) AS live_mae
      FROM answers WHERE phase = 'live' GROUP BY ALL)
LEFT JOIN (SELECT model_name, model_version, avg(abs(error)) AS validation_mae
           FROM answers WHERE phase = 'validation' GROUP BY ALL) USING (model_name, model_version)
