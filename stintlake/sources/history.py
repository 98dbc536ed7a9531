"""Parsers for the history feed: JSON documents with results, laps, pit stops, qualifying and their dimensions.

Every leaf value is a string. A document is the feed's envelope, the bare array inside it or, for races, a
single element of that array. A malformed document produces no rows and does not affect other documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.columns import null
from stintlake.functions.racing import RACE_KEY
from stintlake.functions.text import UNSIGNED_DECIMAL, read_digits, read_number
from stintlake.functions.times import time_text_to_ms
from stintlake.sources.landing import FilePattern, Landing

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DRIVER_CONSTRUCTOR_SCHEMA = (
    "Driver: struct<driverId: string>, Constructor: struct<constructorId: string>"
)


def is_valid_json(content: Column) -> Column:
    """Check whether ``content`` is exactly one JSON value.

    ``from_json`` tolerates trailing text and returns partial results for malformed input. The content is
    therefore wrapped in an object with a trailing sentinel field, which the parser reaches only after a
    complete value. Extra fields after that value would still pass, so the content must also parse as the
    only element of an array.
    """
    wrapped_json = F.concat(F.lit('{"document":'), content, F.lit(',"complete":true}'))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    parsed = F.from_json(wrapped_json, "complete boolean, broken string", options)
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), content, F.lit("]"))
    ).eqNullSafe(1)
    return (
        parsed.eqNullSafe(
            F.struct(F.lit(True).alias("complete"), null("string").alias("broken"))
        )
        & is_single_value
    )


def _is_json_array() -> Column:
    return F.col("content").rlike(r"\A\s*\[")


def _explode_races(documents_df: DataFrame) -> DataFrame:
    """Explode documents into one row per race object, handling all three document formats."""
    items_df = documents_df.select(
        *RACE_KEY, "is_list", F.explode_outer("items").alias("item")
    )
    envelope_races = F.when(~F.col("is_list"), F.col("item.MRData.RaceTable.Races"))
    races = F.coalesce(envelope_races, F.array(F.col("item").dropFields("MRData")))
    return items_df.select(*RACE_KEY, F.inline(races))


def _flatten_results(pages: DataFrame) -> DataFrame:
    return pages.select(*RACE_KEY, "raceName", "Circuit", F.inline("Results")).select(
        *RACE_KEY,
        F.col("raceName").alias("race_name"),
        F.col("Circuit.circuitId").alias("circuit_id"),
        F.col("Driver.driverId").alias("driver_id"),
        F.col("Constructor.constructorId").alias("constructor_id"),
        read_digits("number").alias("car_number"),
        *(read_digits(name).alias(name) for name in ("position", "grid", "laps")),
        read_number("points", UNSIGNED_DECIMAL).alias("points"),
        "status",
    )


def _flatten_lap_timings(pages: DataFrame) -> DataFrame:
    laps_df = pages.select(*RACE_KEY, F.inline("Laps")).select(
        *RACE_KEY, read_digits("number").alias("lap"), "Timings"
    )
    return laps_df.select(*RACE_KEY, "lap", F.inline("Timings")).select(
        *RACE_KEY,
        F.col("driverId").alias("driver_id"),
        "lap",
        read_digits("position").alias("position"),
        F.col("time").alias("lap_time"),
    )


def _flatten_pit_stops(pages: DataFrame) -> DataFrame:
    return pages.select(*RACE_KEY, F.inline("PitStops")).select(
        *RACE_KEY,
        F.col("driverId").alias("driver_id"),
        read_digits("stop").alias("stop"),
        read_digits("lap").alias("lap"),
        F.col("time").alias("clock_time"),
        "duration",
    )


def _flatten_qualifying(pages: DataFrame) -> DataFrame:
    return pages.select(*RACE_KEY, F.inline("QualifyingResults")).select(
        *RACE_KEY,
        F.col("Driver.driverId").alias("driver_id"),
        F.col("Constructor.constructorId").alias("constructor_id"),
        read_digits("position").alias("position"),
        *(
            time_text_to_ms(f"Q{segment}").alias(f"q{segment}_ms")
            for segment in (1, 2, 3)
        ),
    )


@dataclass(frozen=True)
class RaceDataset:
    """A per-race dataset: its target lake table, the schema of its JSON fields and the function that flattens them."""

    table: str
    fields: str
    flatten: Callable[[DataFrame], DataFrame]


RACE_DATASETS = {
    "results": RaceDataset(
        "race_results",
        f"""raceName: string, Circuit: struct<circuitId: string>, Results: array<struct<number: string,
            position: string, points: string, grid: string, laps: string, status: string, {_DRIVER_CONSTRUCTOR_SCHEMA}>>""",
        _flatten_results,
    ),
    "laps": RaceDataset(
        "laps_all",
        """Laps: array<struct<number: string,
            Timings: array<struct<driverId: string, position: string, time: string>>>>""",
        _flatten_lap_timings,
    ),
    "pit_stops": RaceDataset(
        "pit_stops",
        "PitStops: array<struct<driverId: string, lap: string, stop: string, time: string, duration: string>>",
        _flatten_pit_stops,
    ),
    "qualifying": RaceDataset(
        "qualifying",
        f"QualifyingResults: array<struct<position: string, Q1: string, Q2: string, Q3: string, {_DRIVER_CONSTRUCTOR_SCHEMA}>>",
        _flatten_qualifying,
    ),
}


def _build_race_file_pattern(datasets: Iterable[str]) -> FilePattern:
    return FilePattern("history", rf"({'|'.join(datasets)})/([0-9]+)/([0-9]+)\.json")


def _with_race_columns(df: DataFrame, pattern: FilePattern) -> DataFrame:
    path_columns = {
        "dataset": pattern.part(1),
        "season": pattern.number(2),
        "round": pattern.number(3),
    }
    return df.withColumns(path_columns).dropna(subset=list(RACE_KEY))


def list_race_files(landing: Landing) -> DataFrame:
    """List the current ``history/DATASET/SEASON/ROUND.json`` files with their dataset, season and round."""
    pattern = _build_race_file_pattern(RACE_DATASETS)
    return _with_race_columns(landing.current_listing(pattern), pattern)


def read_race_documents(
    landing: Landing, datasets: Iterable[str] = tuple(RACE_DATASETS)
) -> DataFrame:
    """Parse the race files of the given datasets and add a ``readable`` flag. See :func:`list_race_files`."""
    datasets = list(datasets)
    pattern = _build_race_file_pattern(datasets)
    race_fields = ", ".join(RACE_DATASETS[name].fields for name in datasets)
    schema = f"array<struct<{race_fields}, MRData: struct<RaceTable: struct<Races: array<struct<{race_fields}>>>>>>"
    files_df = _with_race_columns(landing.current_files(pattern), pattern)
    validated_df = files_df.withColumn("readable", is_valid_json(F.col("content")))
    items = F.when(
        F.col("readable"), F.from_json("content", schema, _STRICT_JSON_OPTIONS)
    )
    return validated_df.withColumns({"is_list": _is_json_array(), "items": items}).drop(
        "content"
    )


def race_rows(documents_df: DataFrame, dataset: str) -> DataFrame:
    """Flatten one dataset into rows, deduplicating them because pages may overlap."""
    pages_df = _explode_races(documents_df.filter(F.col("dataset") == dataset))
    return RACE_DATASETS[dataset].flatten(pages_df).distinct()


DIMENSION_FILE_PATTERN = FilePattern(
    "history", r"(seasons|circuits)\.json|(drivers)/[^/]*\.json"
)
_DIMENSION_RECORDS_SCHEMA = """array<struct<
    season: string, circuitId: string, driverId: string, url: string, circuitName: string,
    Location: struct<lat: string, long: string, locality: string, country: string>, permanentNumber: string,
    code: string, givenName: string, familyName: string, dateOfBirth: string, nationality: string>>"""
_DIMENSION_ENVELOPE_SCHEMA = f"""MRData struct<
    SeasonTable: struct<Seasons: {_DIMENSION_RECORDS_SCHEMA}>,
    CircuitTable: struct<Circuits: {_DIMENSION_RECORDS_SCHEMA}>,
    DriverTable: struct<Drivers: {_DIMENSION_RECORDS_SCHEMA}>>"""

# Primary key of each dimension table.
DIMENSION_KEYS = {
    "seasons": "season_id",
    "circuits": "circuit_id",
    "drivers": "driver_id",
}


def _select_by_dimension(seasons: str, circuits: str, drivers: str) -> Column:
    dimension = F.col("dimension")
    case_expr = F.when(dimension == "seasons", F.col(seasons)).when(
        dimension == "circuits", F.col(circuits)
    )
    return case_expr.otherwise(F.col(drivers))


def read_dimension_documents(landing: Landing) -> DataFrame:
    """Read every version of the season, circuit and driver files, with a ``readable`` flag and parsed ``records``.

    Older versions are included because a record is retained even when newer files omit it.
    """
    parsed_df = landing.all_landings(DIMENSION_FILE_PATTERN).select(
        "file_id",
        "file_path",
        "landed_at",
        F.concat(DIMENSION_FILE_PATTERN.part(1), DIMENSION_FILE_PATTERN.part(2)).alias(
            "dimension"
        ),
        is_valid_json(F.col("content")).alias("readable"),
        F.when(
            _is_json_array(),
            F.from_json("content", _DIMENSION_RECORDS_SCHEMA, _STRICT_JSON_OPTIONS),
        ).alias("bare"),
        F.when(
            ~_is_json_array(),
            F.from_json("content", _DIMENSION_ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)[
                "MRData"
            ],
        ).alias("data"),
    )
    envelope_records = _select_by_dimension(
        "data.SeasonTable.Seasons",
        "data.CircuitTable.Circuits",
        "data.DriverTable.Drivers",
    )
    records = F.when(F.col("readable"), F.coalesce("bare", envelope_records))
    return parsed_df.withColumn("records", records).drop("bare", "data")


def _get_dimension_columns(dimension: str) -> dict[str, Column]:
    if dimension == "seasons":
        return {"season_id": F.col("season")}
    if dimension == "circuits":
        return {
            "circuit_id": F.col("circuitId"),
            "circuit_name": F.col("circuitName"),
            "latitude": read_number(F.col("Location.lat")),
            "longitude": read_number(F.col("Location.long")),
            "locality": F.col("Location.locality"),
            "country": F.col("Location.country"),
        }
    return {
        "driver_id": F.col("driverId"),
        "code": F.col("code"),
        "permanent_number": read_digits("permanentNumber"),
        "given_name": F.col("givenName"),
        "family_name": F.col("familyName"),
        "date_of_birth": F.col("dateOfBirth"),
        "nationality": F.col("nationality"),
    }


def extract_dimension_records(documents_df: DataFrame, dimension: str) -> DataFrame:
    """Extract every version of one dimension's records, with ``landed`` as the oldest-to-newest sort key."""
    exploded_df = documents_df.filter(F.col("dimension") == dimension).select(
        "landed_at", "file_id", F.posexplode_outer("records").alias("entry", "record")
    )
    records_df = exploded_df.select(
        F.struct("landed_at", "file_id", "entry").alias("landed"), "record.*"
    )
    columns = (
        value.alias(name) for name, value in _get_dimension_columns(dimension).items()
    )
    return records_df.select(*columns, "url", "landed").filter(
        F.col(DIMENSION_KEYS[dimension]).isNotNull()
    )


def get_latest_records(versions_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently landed record for each key, without merging fields across versions."""
    latest_df = versions_df.groupBy(key).agg(
        F.max_by(F.struct(*versions_df.columns), "landed").alias("newest")
    )
    return latest_df.select("newest.*")


def build_dimension_lookup(
    seasons: DataFrame, circuits: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Union the three dimension tables into one lookup table of IDs and display names."""

    def to_lookup_schema(df: DataFrame, kind: str, **column_mapping: str) -> DataFrame:
        names = ("record_id", "display_name", "given_name", "code", "country")
        columns = (
            (
                F.col(column_mapping[name])
                if name in column_mapping
                else null("string")
            ).alias(name)
            for name in names
        )
        return df.select(F.lit(kind).alias("kind"), *columns, "url")

    driver_mapping = {
        "display_name": "family_name",
        "given_name": "given_name",
        "code": "code",
        "country": "nationality",
    }
    return (
        to_lookup_schema(seasons, "season", record_id="season_id")
        .union(
            to_lookup_schema(
                circuits,
                "circuit",
                record_id="circuit_id",
                display_name="circuit_name",
                country="country",
            )
        )
        .union(
            to_lookup_schema(drivers, "driver", record_id="driver_id", **driver_mapping)
        )
    )


def find_unreadable_paths(documents_df: DataFrame) -> DataFrame:
    """Return the paths of race or dimension documents whose content is missing or is not valid JSON."""
    return documents_df.filter(~F.col("readable")).select("file_path").distinct()
