WITH laps AS (
    SELECT *, try_cast(regexp_extract(tire_compound, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS compound_number FROM lap_features
), counted (rule_no, failed_rows, total_rows, min_value, max_value) AS (
    SELECT unnest([1, 5])::BIGINT, 0::BIGINT, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE
    UNION ALL SELECT 2, count(*) - count(lap_time_ms), count(*), NULL, NULL FROM laps
    UNION ALL SELECT 3, count(*) FILTER (lap_time_ms NOT BETWEEN 30000 AND 300000), count(lap_time_ms),
                     min(lap_time_ms), max(lap_time_ms) FROM laps
    UNION ALL SELECT 4, count(*) FILTER (position NOT BETWEEN 1 AND 24), count(position), min(position), max(position) FROM laps
    UNION ALL SELECT 6, count(*) FILTER (tire_compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')),
                     count(tire_compound), NULL, NULL FROM laps
    UNION ALL SELECT 7, count(*) FILTER (tire_age_laps <= 0), count(tire_age_laps), NULL, NULL FROM laps
    UNION ALL SELECT 8, count(*) FILTER (compound_number NOT BETWEEN 1 AND 5), count(compound_number),
                     min(compound_number), max(compound_number) FROM laps
)
SELECT rule_no, failed_rows = 0 AND (total_rows > 0 OR rule_no IN (2, 6, 7)) AS passed, rule_no = 1 AS critical,
       failed_rows, total_rows, min_value, max_value
FROM counted
