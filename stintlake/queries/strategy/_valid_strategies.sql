-- The strategies whose pit laps are all there, positive and distinct.
SELECT * FROM strategies
WHERE len(list_distinct(list_filter(list_transform(stops, lambda stop: stop.pit_lap), lambda lap: lap > 0))) = len(stops)
