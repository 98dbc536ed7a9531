SELECT *, count(*) OVER (PARTITION BY shard) AS shard_races, sum(lap_rows) OVER (PARTITION BY shard)::BIGINT AS shard_rows
FROM (SELECT race_id, year, round, ntile(4) OVER (ORDER BY year, round, race_id) - 1 AS shard, coalesce(laps, 0) AS lap_rows
      FROM races LEFT JOIN (SELECT race_id, count(*) AS laps FROM lap_features GROUP BY race_id) USING (race_id))
