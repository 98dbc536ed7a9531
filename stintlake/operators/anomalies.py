"""Detect anomalous rows in the lake tables and summarise them as data quality findings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import record
from stintlake.functions.numbers import is_finite, has_distinct_values
from stintlake.functions.racing import (
    CHANNEL_RANGES,
    FIRST_TELEMETRY_SEASON,
    RACE_KEY,
    SESSION_LAP_KEY,
    STOP_SECONDS_RANGE,
    VALID_COMPOUNDS,
    race_id,
)
from stintlake.functions.times import time_text_to_seconds
from stintlake.operators.conform import result_id_columns, replace_nan_with_null
from stintlake.operators.joins import join_lookup
from stintlake.sources.workspace import materialize

OUTLIER_Z_THRESHOLD = 3
MIN_CIRCUIT_LAPS = 5
MAX_PLAUSIBLE_STOPS = 5

MISSING_DRIVER = "missing_driver_id"
INVALID_COMPOUND = "invalid_compound"
MAX_EXAMPLES = 5
MAX_COMPOUND_EXAMPLES = 10

_CHANNEL_CHECKS = {
    "out_of_range_speed": "speed",
    "out_of_range_throttle": "throttle",
    "out_of_range_gear": "n_gear",
    "out_of_range_rpm": "rpm",
}


def find_outlier_laps(
    session_laps: DataFrame,
    deviations: float = OUTLIER_Z_THRESHOLD,
    min_laps: int = MIN_CIRCUIT_LAPS,
) -> DataFrame:
    """Return laps more than ``deviations`` standard deviations from their circuit's mean lap time.

    Circuits with fewer than ``min_laps`` timed laps, or with zero variance, have no outliers.
    """
    timed_laps = session_laps.filter(
        F.col("circuit_id").isNotNull() & is_finite("lap_time")
    )
    stddev = F.when(
        (F.count("*") >= min_laps) & has_distinct_values("lap_time"),
        F.stddev_samp("lap_time"),
    )
    circuit_stats = timed_laps.groupBy("circuit_id").agg(
        F.avg("lap_time").alias("circuit_mean"), stddev.alias("circuit_std")
    )
    z_score = F.try_divide(F.col("lap_time") - F.col("circuit_mean"), "circuit_std")
    scored_df = join_lookup(timed_laps, circuit_stats, ["circuit_id"]).select(
        *SESSION_LAP_KEY,
        "circuit_id",
        "lap_time",
        "circuit_mean",
        "circuit_std",
        z_score.alias("z_score"),
    )
    return scored_df.filter(F.abs("z_score") > deviations)


def find_races_without_telemetry(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return races with timed laps but no telemetry samples, flagging whether the feed existed that season."""
    lap_counts = laps.groupBy(*RACE_KEY).agg(F.count("*").alias("lap_rows"))
    telemetry_expected = (F.col("season") >= FIRST_TELEMETRY_SEASON).alias(
        "telemetry_expected"
    )
    unmatched_df = lap_counts.join(
        samples.select(*RACE_KEY).distinct(), list(RACE_KEY), "left_anti"
    )
    return unmatched_df.select(
        race_id().alias("race_id"), *RACE_KEY, "lap_rows", telemetry_expected
    )


def count_stops_per_result(
    results: DataFrame, pit_stops: DataFrame, max_stops: int = MAX_PLAUSIBLE_STOPS
) -> DataFrame:
    """Count the distinct pit stops of each classified driver and flag whether the count is plausible."""
    join_keys = [*RACE_KEY, "driver_id"]
    race_drivers = (
        results.select(
            *RACE_KEY, result_id_columns(results)["driver_id"].alias("driver_id")
        )
        .distinct()
        .dropna()
    )
    stop_counts = (
        pit_stops.select(*join_keys, "stop", "lap")
        .distinct()
        .groupBy(*join_keys)
        .count()
    )
    joined_df = race_drivers.join(stop_counts, join_keys, "left").select(
        *join_keys, F.coalesce("count", F.lit(0)).alias("stop_count")
    )
    return joined_df.withColumn("plausible", F.col("stop_count") <= max_stops)


def _lap_label(driver_col: str, lap_col: str) -> Column:
    return F.concat_ws(
        " ",
        race_id(),
        driver_col,
        F.concat(F.lit("lap "), F.col(lap_col).cast("string")),
    )


@dataclass(frozen=True)
class _Check:
    """A data quality check: a violation condition, a label for failing rows and an optional value for min/max stats."""

    name: str
    offends: Column | bool
    offender: Column
    value: Column | None = None


def _iter_table_checks(
    tables: Mapping[str, DataFrame],
) -> Iterator[tuple[str, DataFrame, list[_Check]]]:
    """Yield the dataset name, the rows to validate and their checks for the available tables."""
    lap_label = _lap_label("driver_id", "lap")
    session_lap_label = _lap_label("driver", "lap_number")
    if "laps_all" in tables:
        yield "laps_all", tables["laps_all"].filter(F.isnull("driver_id")), [
            _Check(MISSING_DRIVER, True, lap_label)
        ]
    if "session_laps" in tables:
        laps = tables["session_laps"]
        quoted_compound = F.concat(F.lit("'"), "compound", F.lit("'"))
        compound_check = _Check(
            INVALID_COMPOUND, ~F.col("compound").isin(*VALID_COMPOUNDS), quoted_compound
        )
        yield "session_laps", laps, [
            _Check(MISSING_DRIVER, F.isnull("driver"), session_lap_label),
            compound_check,
        ]
        yield "session_laps", find_outlier_laps(laps), [
            _Check("lap_time_outlier", True, session_lap_label)
        ]
    if "telemetry_all" in tables:
        range_checks = [
            _Check(
                name,
                ~F.col(channel).between(*CHANNEL_RANGES[channel]),
                session_lap_label,
                F.col(channel),
            )
            for name, channel in _CHANNEL_CHECKS.items()
        ]
        yield "telemetry_all", replace_nan_with_null(
            tables["telemetry_all"]
        ), range_checks
    if "telemetry_all" in tables and "laps_all" in tables:
        races_without_telemetry = find_races_without_telemetry(
            tables["laps_all"], tables["telemetry_all"]
        )
        yield "telemetry_all", races_without_telemetry, [
            _Check("empty_session_telemetry", True, F.col("race_id"))
        ]
    if "pit_stops" in tables:
        seconds, (min_seconds, max_seconds) = F.col("seconds"), STOP_SECONDS_RANGE
        duration_checks = [
            _Check("pit_stop_too_short", seconds < min_seconds, lap_label, seconds),
            _Check("pit_stop_too_long", seconds > max_seconds, lap_label, seconds),
        ]
        yield "pit_stops", tables["pit_stops"].withColumn(
            "seconds", time_text_to_seconds("duration")
        ), duration_checks


def _find_violations(dataset: str, rows: DataFrame, checks: list[_Check]) -> DataFrame:
    """Run all checks in a single scan and return one row per check and distinct ``offender``.

    Passing rows are aggregated into one row with a null ``offender``, which contributes only its min and max values.
    """
    check_structs = (
        record(
            check_name=check.name,
            offender=F.when(F.lit(check.offends), check.offender),
            value=F.lit(check.value).cast("double"),
        )
        for check in checks
    )
    return (
        rows.select(F.inline(F.array(*check_structs)))
        .groupBy("check_name", "offender")
        .agg(
            F.count("offender").alias("rows"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumn("dataset", F.lit(dataset))
    )


def find_anomalies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dataset and failed check, with example violations in ``detail``.

    ``tables`` must contain at least one of ``laps_all``, ``session_laps``, ``telemetry_all`` and ``pit_stops``.
    A lap without a driver is an ERROR, because no feature can be built from it; all other findings are WARNINGs.
    """
    check_keys = ["dataset", "check_name"]
    violations = materialize(
        reduce(DataFrame.union, starmap(_find_violations, _iter_table_checks(tables)))
    )
    totals = violations.groupBy(*check_keys).agg(
        F.sum("rows").alias("finding_count"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
    )
    # The larger of the two rank limits is pushed down to each task before the shuffle by check.
    rank = F.row_number().over(
        Window.partitionBy(*check_keys).orderBy(F.desc("rows"), "offender")
    )
    is_example = (F.col("check_name") == INVALID_COMPOUND) | (
        F.col("rank") <= MAX_EXAMPLES
    )
    examples = F.array_join(
        F.sort_array(F.collect_list(F.when(is_example, F.col("offender")))), "; "
    )
    top_violations = violations.withColumn("rank", rank).filter(
        F.col("rank") <= MAX_COMPOUND_EXAMPLES
    )
    details = top_violations.groupBy(*check_keys).agg(examples.alias("detail"))
    severity = F.when(F.col("check_name") == MISSING_DRIVER, "ERROR").otherwise(
        "WARNING"
    )
    findings = totals.filter(F.col("finding_count") > 0).join(details, check_keys)
    return findings.select(
        *check_keys,
        severity.alias("severity"),
        "finding_count",
        "min_value",
        "max_value",
        "detail",
    )
