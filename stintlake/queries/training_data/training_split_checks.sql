WITH dated AS (
    SELECT race_id, ${_date_year} AS dated_year, if(dated_year IS NULL, NULL, try_cast(date_text[1:10] AS DATE)) AS day
    FROM (SELECT race_id, race_date AS date_text FROM races)
), assigned AS ${temporal_split}
SELECT split, count(*) AS lap_rows, (count(lap_time_ms) + count(tire_age_laps)) / (2 * count(*)) AS completeness,
       min(day) AS first_race_date, max(day) AS last_race_date,
       count(*) FILTER (sign(dated_year - 2023) <> sign(year - 2023)) AS misplaced_rows,
       completeness > 0.95 AND misplaced_rows = 0 AS passed
FROM assigned JOIN lap_features USING (race_id, driver_id, lap_number) JOIN dated USING (race_id)
GROUP BY split
