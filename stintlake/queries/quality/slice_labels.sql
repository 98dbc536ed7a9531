SELECT season, round, session_type, driver, lap_number, era, team_tier, circuit_type, weather FROM ${_labelled_laps}
