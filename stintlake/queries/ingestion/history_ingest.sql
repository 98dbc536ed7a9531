WITH stored AS (
    SELECT season, 'results' AS dataset FROM ${json_race_results}
    UNION ALL SELECT season, 'laps' FROM ${json_lap_timings}
    UNION ALL SELECT season, 'pit_stops' FROM ${json_pit_stops}
    UNION ALL SELECT season, 'qualifying' FROM ${json_qualifying}
)
SELECT season, dataset, files, unreadable_files, coalesce(row_count, 0) AS row_count
FROM (SELECT season, dataset, count(*) AS files, count(*) - count(doc) AS unreadable_files
      FROM ${_race_files} GROUP BY ALL)
LEFT JOIN (SELECT season, dataset, count(*) AS row_count FROM stored GROUP BY ALL) USING (season, dataset)
