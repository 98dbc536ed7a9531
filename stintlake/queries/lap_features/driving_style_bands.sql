WITH laps AS ${clean_laps},
sorted AS (SELECT list(mean_throttle ORDER BY mean_throttle) AS throttles, count(*) - 1 AS steps FROM laps),
cuts AS (
    SELECT list_transform([33 * steps, 66 * steps], lambda hundredths: throttles[1 + hundredths // 100]
               + (throttles[1 + (hundredths + 99) // 100] - throttles[1 + hundredths // 100]) * (hundredths % 100 / 100)) AS cut
    FROM sorted
)
SELECT *, (CASE WHEN mean_throttle < low_cut THEN 0 WHEN mean_throttle > high_cut THEN 2 ELSE 1 END)::BIGINT AS driving_style
FROM (SELECT season, round, driver, lap_number, mean_throttle,
             (SELECT cut[1] FROM cuts) AS low_cut, (SELECT cut[2] FROM cuts) AS high_cut FROM laps)
