WITH results AS ${conform_results},
everyone AS (
    SELECT driver_id FROM drivers UNION SELECT driver_id FROM laps_all UNION SELECT driver_id FROM results
), totals AS (
    SELECT driver_id, 'results' AS basis, count(*) AS races, count(*) FILTER (position = 1) AS wins,
           count(*) FILTER (position <= 3) AS podiums, sum(points) AS points_total, list(DISTINCT season) AS seasons
    FROM results GROUP BY driver_id
    UNION ALL
    SELECT driver_id, 'laps', count(DISTINCT (season, round)), 0, 0, 0, list(DISTINCT season)
    FROM laps_all ANTI JOIN results USING (driver_id) GROUP BY driver_id
)
SELECT driver_id, given_name, family_name, nationality, code, coalesce(basis, 'none') AS basis,
       coalesce(races, 0) AS races, coalesce(wins, 0) AS wins, coalesce(podiums, 0) AS podiums,
       coalesce(points_total, 0) AS points_total, coalesce(array_to_string(list_sort(seasons), ','), '') AS seasons
FROM everyone LEFT JOIN drivers USING (driver_id) LEFT JOIN totals USING (driver_id)
WHERE driver_id IS NOT NULL
