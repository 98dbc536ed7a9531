-- Every cell of the lake tables, as text or as a number according to its column. NaN is null.
WITH cells AS (
    SELECT 'laps_all' AS table_name, * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM laps_all)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'session_laps', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM session_laps)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'telemetry_all', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM telemetry_all)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'race_results', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM race_results)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'pit_stops', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM pit_stops)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, cell.kind = 'VARCHAR' AS is_text,
       CASE WHEN is_text THEN cell.text END AS text,
       CASE WHEN cell.kind = 'BOOLEAN' THEN (cell.text = 'true')::INT
            WHEN NOT is_text THEN nullif(try_cast(cell.text AS DOUBLE), 'nan'::DOUBLE) END AS number
FROM cells
