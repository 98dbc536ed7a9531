SELECT lap_features.* EXCLUDE (ingested_at), year, circuit_id, race_name FROM lap_features JOIN races USING (race_id)
