WITH opened AS (
    SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: trim(line) <> '')[1] AS line,
           CASE WHEN ${_is_session_file}
                THEN 'sessions/' || regexp_extract(file_path, '^[^/]+/[^/]+/[^/]+/([^/]+/(laps|weather|telemetry))', 1)
                ELSE 'export/' || ${_export_table} END AS feed
    FROM raw_files
), headed AS (
    SELECT *, list_distinct(list_filter(${_line_fields}, lambda name: name <> '')) AS names FROM opened WHERE feed IS NOT NULL
), paired AS (
    SELECT *, lag(file_id) OVER in_order AS previous_file_id, lag(names) OVER in_order AS names_before
    FROM headed WHERE len(names) > 0
    WINDOW in_order AS (PARTITION BY feed ORDER BY landed_at, file_id)
)
SELECT feed, file_id, file_path, landed_at, previous_file_id, column_name,
       if(column_name IN names, 'added', 'removed') AS change
FROM (SELECT *, unnest(list_distinct(names || names_before)) AS column_name FROM paired)
WHERE (column_name IN names) <> (column_name IN names_before)
