-- The strategy laps with the latest year held out, and circuit codes from the other years.
WITH laps AS (SELECT *, if(year = max(year) OVER (), 'test', 'train') AS split FROM ${strategy_training_tables}),
codes AS (
    SELECT circuit_id, row_number() OVER (ORDER BY circuit_id) - 1 AS code
    FROM laps WHERE split = 'train' AND circuit_id IS NOT NULL GROUP BY circuit_id
)
SELECT laps.*, coalesce(code, -1) AS circuit_id_enc FROM laps LEFT JOIN codes USING (circuit_id)
