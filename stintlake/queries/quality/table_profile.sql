WITH finite_cells AS (
    SELECT * REPLACE (CASE WHEN isfinite(number) THEN number END AS number)
    FROM ${_lake_cells} WHERE table_name <> 'session_laps'
), measured AS (
    SELECT table_name, column_name, is_text, count(*) AS row_count, count(*) - count(number) - count(text) AS null_count,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
           stddev_samp(number) AS std_value, median(number) AS median_value, count(DISTINCT text) AS texts
    FROM finite_cells GROUP BY ALL
), frequent AS (
    SELECT table_name, column_name, list(text ORDER BY uses DESC, text)[1:5] AS top_texts,
           list(uses ORDER BY uses DESC, text)[1:5] AS top_uses
    FROM (SELECT table_name, column_name, text, count(*) AS uses FROM finite_cells WHERE text IS NOT NULL GROUP BY ALL)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, row_count,
       100 - 100 * sum(null_count) OVER whole / sum(row_count) OVER whole AS completeness_pct,
       null_count, 100 * null_count / row_count AS null_pct, min_value, max_value, mean_value, std_value, median_value,
       CASE WHEN is_text THEN texts END AS unique_count,
       CASE WHEN is_text THEN coalesce(top_texts, []) END AS top_values,
       CASE WHEN is_text THEN coalesce(top_uses, []) END AS top_counts
FROM measured LEFT JOIN frequent USING (table_name, column_name)
WINDOW whole AS (PARTITION BY table_name)
