"""Enrich session laps with their circuit and the weather at the time of each lap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import column
from stintlake.functions.numbers import finite
from stintlake.functions.racing import RACE_KEY, SESSION_KEY
from stintlake.functions.text import SCIENTIFIC, read_number
from stintlake.operators.race_state import TEMPERATURE_COLUMNS


def _normalize_session_time(seconds: Column) -> Column:
    return F.round(finite(seconds), 3)


def _with_session_time(laps_df: DataFrame) -> DataFrame:
    """Add ``clock_s``: the lap's session time, falling back to the driver's cumulative lap time."""
    lap_window = Window.partitionBy(*SESSION_KEY, "driver").orderBy(
        "lap_number", F.asc_nulls_last("lap_time")
    )
    is_first_row_of_lap = (
        ~F.lag("lap_number").over(lap_window).eqNullSafe(F.col("lap_number"))
    )
    lap_times_df = laps_df.withColumn(
        "_counted",
        F.when(F.col("driver").isNotNull() & is_first_row_of_lap, F.col("lap_time")),
    )
    cumulative_time = F.sum("_counted").over(
        lap_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return lap_times_df.withColumn(
        "clock_s",
        _normalize_session_time(F.coalesce("session_seconds", cumulative_time)),
    ).drop("_counted")


def _deduplicate_readings(weather_df: DataFrame) -> DataFrame:
    """Keep one ``_reading`` per session and time, preferring the highest temperature, then one with rainfall."""
    timed_df = weather_df.withColumn(
        "clock_s", _normalize_session_time(F.col("session_seconds"))
    ).dropna(subset="clock_s")
    reading = F.struct(
        "clock_s",
        *(finite(name).alias(name) for name in TEMPERATURE_COLUMNS),
        "rainfall",
    )
    return timed_df.groupBy(*SESSION_KEY, "clock_s").agg(
        F.max(reading).alias("_reading")
    )


def with_weather(laps_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add ``clock_s``, ``reading_s``, both temperatures and ``rainfall`` to every lap, including duplicates.

    This is an as-of join: each lap gets its session's latest reading at or before ``clock_s``, falling back to the
    earliest. The lap's own string values in ``own_track_temp``, ``own_air_temp`` and ``own_rainfall`` take
    precedence over the reading. Duplicate laps are collapsed into one row with a count and exploded afterwards,
    which bounds each session's window partition to cars times laps during the sort.
    """
    distinct_laps_df = laps_df.groupBy(*map(column, laps_df.columns)).agg(
        F.count("*").alias("_copies")
    )
    timeline_df = _with_session_time(distinct_laps_df).unionByName(
        _deduplicate_readings(weather_df), allowMissingColumns=True
    )
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("clock_s", "_copies")
    latest_reading = F.max("_reading").over(
        session_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    earliest_reading = F.min("_reading").over(
        session_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    matched_df = timeline_df.withColumn(
        "_reading", F.coalesce(latest_reading, earliest_reading)
    ).filter(F.col("_copies").isNotNull())

    def resolve_temperature(name: str) -> Column:
        lap_value = F.col(f"own_{name}")
        return F.when(lap_value.isNull(), F.col("_reading")[name]).otherwise(
            finite(read_number(lap_value, SCIENTIFIC))
        )

    weather_columns = {
        "reading_s": F.col("_reading.clock_s"),
        **{name: resolve_temperature(name) for name in TEMPERATURE_COLUMNS},
        "rainfall": F.coalesce(
            "own_rainfall", F.col("_reading.rainfall").cast("string")
        ),
        "_copies": F.explode(F.sequence(F.lit(1), "_copies")),
    }
    return matched_df.withColumns(weather_columns).drop(
        "_copies", "_reading", "own_track_temp", "own_air_temp", "own_rainfall"
    )


def with_circuit(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add the ``circuit_id`` of each row's race. If the results list several, use the lowest in code point order."""
    return df.join(
        results_df.groupBy(*RACE_KEY).agg(F.min("circuit_id").alias("circuit_id")),
        list(RACE_KEY),
        "left",
    )
