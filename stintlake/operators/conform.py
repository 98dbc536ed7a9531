"""Conform source feeds to common column names, units and grain."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType, DoubleType, FloatType, StringType

from stintlake.functions.columns import column, null, nulls_last_struct
from stintlake.functions.numbers import finite, nan_to_null
from stintlake.functions.racing import (
    RACE_KEY,
    RACE_SESSION,
    TIMED_LAP_KEY,
    race_id,
    split_race_id,
)
from stintlake.functions.text import empty_to_null, extract_dict_repr_value, strip
from stintlake.functions.times import seconds_to_ms, time_text_to_ms

# Column name aliases across feeds, in order of preference.
DRIVER_ALIASES = ("driver_id", "driver", "driverId", "Driver")
LAP_ALIASES = ("lap_number", "lap", "LapNumber")
TIME_ALIASES = ("lap_time", "LapTime", "time")
POSITION_ALIASES = ("position", "Position")
COMPOUND_ALIASES = ("compound", "tire_compound", "Compound")
SEASON_ALIASES = ("season", "year")

# Default season for results without a season column.
FALLBACK_SEASON = 2020

# Target cells (rows x columns) per deduplication task. The task's hash tables use about 25 bytes per cell.
CELLS_PER_TASK = 5_000_000
ROW_HASH = "_row_hash"


def find_first_column(rows: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the first of ``candidates`` that is a column of ``rows``, or None."""
    return next((name for name in candidates if name in rows.columns), None)


def _resolve_required_column(rows: DataFrame, candidates: Sequence[str]) -> str:
    name = find_first_column(rows, candidates)
    if name is None:
        raise ValueError(
            f"Expected one of the columns {list(candidates)}, but got {rows.columns}"
        )
    return name


def _resolve_optional_column(
    rows: DataFrame, candidates: Sequence[str], default: Column
) -> Column:
    name = find_first_column(rows, candidates)
    return F.col(name) if name else default


def conform_feed(laps: DataFrame, feed: str) -> DataFrame:
    """Map a lap feed to the common schema, resolving column aliases. No rows are dropped.

    Lap time may be a string, seconds or an interval. ``session_type`` defaults to the race session.
    Feeds without season and round columns may identify races by ``race_id``.
    """
    time_col = _resolve_required_column(laps, TIME_ALIASES)
    time_type = laps.schema[time_col].dataType
    if isinstance(time_type, StringType):
        lap_time_ms = time_text_to_ms(time_col)
    elif isinstance(time_type, DayTimeIntervalType):
        lap_time_ms = seconds_to_ms(
            F.col(time_col).cast("decimal(19,6)").cast("double")
        )
    else:
        lap_time_ms = seconds_to_ms(F.col(time_col).cast("double"))
    if "round" in laps.columns:
        race_key_cols = {
            "season": F.col(_resolve_required_column(laps, SEASON_ALIASES)).cast(
                "bigint"
            ),
            "round": F.col("round").cast("bigint"),
        }
    else:
        race_key_cols = split_race_id(_resolve_required_column(laps, ["race_id"]))
    return laps.withColumns(race_key_cols).select(
        F.lit(feed).alias("feed"),
        race_id().alias("race_id"),
        *RACE_KEY,
        _resolve_optional_column(laps, ["session_type"], F.lit(RACE_SESSION)).alias(
            "session_type"
        ),
        F.col(_resolve_required_column(laps, DRIVER_ALIASES))
        .cast("string")
        .alias("driver_ref"),
        F.col(_resolve_required_column(laps, LAP_ALIASES))
        .try_cast("bigint")
        .alias("lap_number"),
        lap_time_ms.alias("lap_time_ms"),
        _resolve_optional_column(laps, POSITION_ALIASES, null("bigint"))
        .try_cast("bigint")
        .alias("position"),
        _resolve_optional_column(laps, COMPOUND_ALIASES, null("string")).alias(
            "tire_compound"
        ),
    )


def result_id_columns(results: DataFrame) -> dict[str, Column]:
    """Return ``driver_id`` and ``constructor_id`` expressions, parsed from dict reprs if the columns are missing."""
    return {
        "driver_id": _resolve_optional_column(
            results, ["driver_id"], extract_dict_repr_value("driver", "driverId")
        ),
        "constructor_id": _resolve_optional_column(
            results,
            ["constructor_id"],
            extract_dict_repr_value("constructor", "constructorId"),
        ),
    }


def normalize_results(results: DataFrame) -> DataFrame:
    """Return distinct race results with flat driver, constructor and race ID columns."""
    season = _resolve_optional_column(
        results, SEASON_ALIASES, F.lit(FALLBACK_SEASON)
    ).cast("bigint")
    normalized = results.withColumns(
        {"season": season, "points": finite("points"), **result_id_columns(results)}
    )
    deduplicated = normalized.select(
        *RACE_KEY,
        "driver_id",
        "constructor_id",
        "circuit_id",
        "grid",
        "position",
        "points",
    ).distinct()
    return deduplicated.select(race_id().alias("race_id"), "*")


def deduplicate_timed_laps(laps: DataFrame) -> DataFrame:
    """Deduplicate the timing feed to one row per race, driver and lap, with ``lap_time_ms``.

    Duplicates and corrections resolve to the lowest lap time, then position, so the result is independent of
    arrival order. Partial aggregation collapses them before the shuffle, leaving at most cars x laps rows per race.
    """
    parsed = laps.filter(
        reduce(
            and_, (F.col(name).isNotNull() for name in (*RACE_KEY, "driver_id", "lap"))
        )
    ).select(
        *RACE_KEY,
        "driver_id",
        F.col("lap").alias("lap_number"),
        "position",
        time_text_to_ms("lap_time").alias("lap_time_ms"),
    )
    deduplicated = parsed.groupBy(*TIMED_LAP_KEY).agg(
        F.min(nulls_last_struct("lap_time_ms", "position")).alias("kept")
    )
    return deduplicated.select(*TIMED_LAP_KEY, "kept.position", "kept.lap_time_ms")


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = (
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    )
    return rows.withColumns({name: nan_to_null(name) for name in float_cols})


def repartition_by_row_hash(rows: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition up to ``row_count`` rows to colocate duplicates, targeting :data:`CELLS_PER_TASK` cells per task.

    Grouping by all columns then needs no further shuffle. Without this, Spark builds a partial aggregation hash table
    per input split, which is wasted on mostly distinct rows, and then one over a fixed fraction of the table.

    The partition key is an added column, :data:`ROW_HASH`, because a constant among the keys triggers another shuffle.
    """
    required_partitions = -(-row_count * len(rows.columns) // CELLS_PER_TASK)
    num_partitions = max(
        required_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    # Skip types for which equal values are not guaranteed to have equal hashes.
    hashable_cols = (
        column(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant| collate ", dtype)
    )
    return rows.withColumn(ROW_HASH, F.xxhash64(F.lit(0), *hashable_cols)).repartition(
        num_partitions, ROW_HASH
    )


def sanitize(rows: DataFrame, count_as: str | None = None) -> DataFrame:
    """Drop all-null rows, trim strings, convert empty strings to null and deduplicate, in that order.

    If set, ``count_as`` names an extra column with the number of input rows merged into each output row.
    """
    columns = [column(name) for name in rows.columns]
    has_value = F.array_contains(
        F.array(*(value.isNotNull() for value in columns)), True
    )
    string_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    )
    cleaned = (
        replace_nan_with_null(rows)
        .filter(has_value)
        .withColumns({name: empty_to_null(strip(name)) for name in string_cols})
    )
    cleaned = repartition_by_row_hash(cleaned, rows.count())
    deduplicated = (
        cleaned.groupBy(*columns, ROW_HASH).agg(F.count("*").alias(count_as))
        if count_as
        else cleaned.distinct()
    )
    return deduplicated.drop(ROW_HASH)


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``rows`` contains duplicate keys."""
    duplicate = rows.groupBy(*key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"A key occurs more than once: {duplicate.asDict()}")
