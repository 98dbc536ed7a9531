SELECT season, round, position, count(*) - 1 AS surplus
FROM race_results WHERE position IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
