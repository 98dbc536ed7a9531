"""Session data source: one directory of lap, telemetry and weather CSV files per session."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.racing import FIRST_TELEMETRY_SEASON, SESSION_KEY
from stintlake.functions.text import (
    SCIENTIFIC,
    read_flag,
    read_number,
    read_whole_number,
)
from stintlake.functions.times import duration_to_seconds, is_timedelta_string
from stintlake.sources import csv_text
from stintlake.sources.landing import FilePattern, Landing

SESSION_FILE_PATTERN = FilePattern(
    "sessions", r"([0-9]+)/([0-9]+)/(FP[123]|[QSR])/(laps|weather|telemetry_[^/]*)\.csv"
)


def _read_measurement(name: str) -> Column:
    return read_number(name, SCIENTIFIC)


# For each dataset, maps the output column name to its CSV header and parser.
SESSION_COLUMNS = {
    "laps": {
        "driver": ("Driver", F.col),
        "lap_number": ("LapNumber", read_whole_number),
        "team": ("Team", F.col),
        "lap_time": ("LapTime", duration_to_seconds),
        "sector1_time": ("Sector1Time", duration_to_seconds),
        "sector2_time": ("Sector2Time", duration_to_seconds),
        "sector3_time": ("Sector3Time", duration_to_seconds),
        "pit_in_time": ("PitInTime", duration_to_seconds),
        "pit_out_time": ("PitOutTime", duration_to_seconds),
        "session_seconds": ("Time", duration_to_seconds),
        "stint": ("Stint", read_whole_number),
        "compound": ("Compound", F.col),
        "tyre_life": ("TyreLife", read_whole_number),
        "fresh_tyre": ("FreshTyre", read_flag),
        "is_accurate": ("IsAccurate", read_flag),
        "own_track_temp": ("TrackTemp", F.col),
        "own_air_temp": ("AirTemp", F.col),
        "own_rainfall": ("Rainfall", F.col),
    },
    "telemetry": {
        "driver": ("Driver", F.col),
        "lap_number": ("LapNumber", read_whole_number),
        "lap_seconds": ("Time", duration_to_seconds),
        "rpm": ("RPM", _read_measurement),
        "speed": ("Speed", _read_measurement),
        "n_gear": ("nGear", read_whole_number),
        "throttle": ("Throttle", _read_measurement),
        "brake": ("Brake", read_flag),
        "drs": ("DRS", read_whole_number),
        "sample_source": ("Source", F.col),
        "distance": ("Distance", _read_measurement),
        "x": ("X", _read_measurement),
        "y": ("Y", _read_measurement),
        "z": ("Z", _read_measurement),
    },
    "weather": {
        "session_seconds": ("Time", duration_to_seconds),
        "air_temp": ("AirTemp", _read_measurement),
        "humidity": ("Humidity", _read_measurement),
        "pressure": ("Pressure", _read_measurement),
        "rainfall": ("Rainfall", read_flag),
        "track_temp": ("TrackTemp", _read_measurement),
        "wind_direction": ("WindDirection", _read_measurement),
        "wind_speed": ("WindSpeed", _read_measurement),
    },
}

# Columns added downstream. Undeclared CSV columns must not collide with these names.
_RESERVED_COLUMNS = (
    "rounds_from",
    "circuit_id",
    "clock_s",
    "reading_s",
    "track_temp",
    "air_temp",
    "rainfall",
)


def with_session_columns(df: DataFrame) -> DataFrame:
    """Add the session key and dataset parsed from the file path, and drop seasons before the feed began."""
    path_columns = {
        "season": SESSION_FILE_PATTERN.number(1),
        "round": SESSION_FILE_PATTERN.number(2),
        "session_type": SESSION_FILE_PATTERN.part(3),
        "dataset": F.substring_index(SESSION_FILE_PATTERN.part(4), "_", 1),
    }
    is_valid_session = (F.col("season") >= FIRST_TELEMETRY_SEASON) & F.col(
        "round"
    ).isNotNull()
    return df.withColumns(path_columns).filter(is_valid_session)


def list_session_files(landing: Landing) -> DataFrame:
    """List the current ``sessions/SEASON/ROUND/TYPE/NAME.csv`` files with their session key and dataset."""
    return with_session_columns(landing.current_listing(SESSION_FILE_PATTERN))


def read_session_blocks(landing: Landing) -> DataFrame:
    """Read the files from :func:`list_session_files` as raw CSV text blocks."""
    return landing.separable(
        with_session_columns(landing.csv_blocks(SESSION_FILE_PATTERN)).drop(
            "file_path"
        ),
        "dataset",
    )


def find_undeclared_columns(blocks_df: DataFrame) -> dict[str, dict[str, bool]]:
    """For each dataset, map every undeclared CSV column to whether it contains any timedelta strings.

    A first line that contains no declared column name is not treated as a header.
    """
    dataset_headers = (
        (name, [header for header, _ in columns.values()])
        for name, columns in SESSION_COLUMNS.items()
    )
    declared_headers = F.create_map(
        *(F.lit(item) for pair in dataset_headers for item in pair)
    )[F.col("dataset")]
    extra_headers = F.array_remove(F.array_except("header", declared_headers), "")
    extra_blocks_df = blocks_df.filter(
        F.arrays_overlap("header", declared_headers) & (F.size(extra_headers) > 0)
    )
    extra_columns = sorted(
        extra_blocks_df.select("dataset", F.explode(extra_headers)).distinct().collect()
    )
    durations_df = (
        csv_text.extract_value_patterns(extra_blocks_df, "dataset")
        .filter(is_timedelta_string("value"))
        .select("dataset", "column_name")
    )
    duration_columns = (
        set(durations_df.distinct().collect()) if extra_columns else set()
    )
    columns_by_dataset = defaultdict(dict)
    for dataset, header in extra_columns:
        columns_by_dataset[dataset][header] = (dataset, header) in duration_columns
    return columns_by_dataset


def parse_session_rows(
    blocks_df: DataFrame,
    dataset: str,
    extra_columns: Mapping[str, bool],
    known_durations: Collection[str] = (),
) -> DataFrame:
    """Parse one dataset into typed rows, with durations in seconds. Rows are not deduplicated.

    ``extra_columns`` (see :func:`find_undeclared_columns`) are appended under their sanitized names. They are
    converted to seconds if flagged as durations or listed in ``known_durations``, and otherwise kept as strings.
    """
    columns = dict(SESSION_COLUMNS[dataset])
    used_names = list(dict.fromkeys([*SESSION_KEY, *columns, *_RESERVED_COLUMNS]))
    for name, (header, is_duration) in zip(
        csv_text.sanitize_column_names([*used_names, *extra_columns])[
            len(used_names) :
        ],
        extra_columns.items(),
    ):
        columns[name] = header, (
            duration_to_seconds if is_duration or name in known_durations else F.col
        )
    dataset_df = blocks_df.filter(F.col("dataset") == dataset).drop("dataset")
    headers, parsers = zip(*columns.values())
    raw_df = csv_text.select_columns(
        dataset_df, {f"text_{index}": header for index, header in enumerate(headers)}
    )
    typed_columns = (parser(f"text_{index}") for index, parser in enumerate(parsers))
    return raw_df.select(*SESSION_KEY, *typed_columns).toDF(*SESSION_KEY, *columns)
