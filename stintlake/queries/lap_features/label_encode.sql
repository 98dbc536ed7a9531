SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code
FROM (SELECT DISTINCT unnest(['driver_id', 'constructor_id', 'circuit_id']) AS column_name,
                      unnest([driver_id, constructor_id, circuit_id]) AS label
      FROM ${_classified_results})
WHERE label IS NOT NULL
