SELECT season || '_' || round AS race_id, season, round,
       row_number() OVER (ORDER BY season, round) AS race_order, race_name, circuit_id
FROM (SELECT DISTINCT season, round FROM laps_all)
LEFT JOIN (
    SELECT season, round, race_name, circuit_id FROM race_results
    QUALIFY row_number() OVER (PARTITION BY season, round
                               ORDER BY position NULLS LAST, race_name NULLS LAST, circuit_id NULLS LAST) = 1
) USING (season, round)
