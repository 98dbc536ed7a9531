"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

TABLE_SCHEMAS = {
    # Lake tables identify a race by the composite key (season, round).
    "laps_all": "season bigint, round bigint, driver_id string, lap bigint, position bigint, lap_time string",
    "pit_stops": """
        season bigint, round bigint, driver_id string, stop bigint, lap bigint, clock_time string,
        duration string""",
    "race_results": """
        season bigint, round bigint, race_name string, circuit_id string, car_number bigint, position bigint,
        grid bigint, points double, laps bigint, status string, driver string, constructor string""",
    "session_laps": """
        season bigint, round bigint, session_type string, driver string, lap_number bigint, team string,
        circuit_id string, lap_time double, sector1_time double, sector2_time double, sector3_time double,
        stint bigint, compound string, tyre_life bigint, fresh_tyre boolean, is_accurate boolean,
        track_temp double, air_temp double, rainfall string""",
    "telemetry_all": """
        season bigint, round bigint, session_type string, driver string, lap_number bigint,
        lap_seconds double, rpm double, speed double, n_gear bigint, throttle double, brake boolean,
        drs bigint, sample_source string, distance double, x double, y double, z double""",
    "drivers": """
        driver_id string, code string, permanent_number bigint, given_name string, family_name string,
        date_of_birth string, nationality string, url string""",
    "strategies": """
        strategy_id bigint, season bigint, round bigint, driver_id string,
        stops array<struct<pit_lap: bigint, compound: string>>""",
    "raw_files": "file_id bigint, file_path string, landed_at timestamp_ntz, content string",
    # Training store tables use their own surrogate keys for races and drivers.
    "races": """
        race_id bigint, year bigint, round bigint, circuit_id string, race_name string, race_date string,
        start_time string, url string""",
    "lap_features": """
        race_id bigint, driver_id bigint, lap_number bigint, lap_time_ms bigint, tire_compound string,
        tire_age_laps bigint, gap_to_car_ahead_ms bigint, gap_to_leader_ms bigint, position bigint,
        pit_stop_flag bigint, ingested_at timestamp_ntz""",
    "prediction_log": """
        prediction_id bigint, predicted_at timestamp_ntz, model_name string, model_version string,
        phase string, race_id bigint, driver_id bigint, lap_number bigint, tire_compound string,
        predicted double, actual double, latency_ms bigint""",
    "brake_settings": """
        race_id bigint, driver_id bigint, lap_number bigint, tire_age_front bigint, tire_age_rear bigint,
        fuel_load double, tire_temp_front double, tire_temp_rear double, track_braking_zones bigint,
        driver_brake_pref double, downforce_level string, brake_bias_front double""",
    # The live feed has one row per message delivery.
    "live_telemetry": """
        message_id bigint, published_at timestamp_ntz, race_id string, driver_id string, lap bigint,
        sampled_at timestamp_ntz, speed double, throttle double, brake boolean, gear bigint, rpm bigint""",
}

# Table and column names used by the bulk exports, where they differ by more than case or underscores.
TABLE_ALIASES = {"session_laps": ("telemetry_laps_all",)}
COLUMN_ALIASES = {
    ("laps_all", "lap_time"): ("time",),
    ("pit_stops", "clock_time"): ("time",),
    ("race_results", "car_number"): ("number",),
    ("telemetry_all", "lap_seconds"): ("Time",),
    ("telemetry_all", "sample_source"): ("Source",),
}

# Laps without a session type default to the race session.
COLUMN_DEFAULTS = {("session_laps", "session_type"): "R"}

# Required key columns. If one is missing, no row is usable, so reading raises instead of returning an empty result.
KEY_COLUMNS = {
    "laps_all": ("season", "round", "driver_id", "lap"),
    "lap_features": ("race_id", "driver_id", "lap_number"),
    "races": ("race_id",),
}
