"""Predefined validation suites for the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stintlake.functions.racing import (
    CHANNEL_RANGES,
    LAP_SECONDS_RANGE,
    POSITION_RANGE,
    RACE_KEY,
    STOP_SECONDS_RANGE,
    VALID_COMPOUNDS,
)
from stintlake.functions.times import time_text_to_seconds
from stintlake.operators.expectations import (
    HasColumns,
    InRange,
    NotNull,
    OneOf,
    Positive,
    Rule,
    evaluate_rules,
)

CHECK_SCHEMA = """dataset string, check_name string, passed boolean, critical boolean,
    failed_rows bigint, total_rows bigint"""

# Columns that may hold time strings, which must be parsed to seconds before the range checks.
_TIME_COLUMNS = ("lap_time", "duration")


def _build_lap_suite(driver_column: str, lap_column: str) -> dict[str, Rule]:
    return {
        "required_columns": HasColumns([driver_column, lap_column, "lap_time"]),
        "driver_not_null": NotNull(driver_column, critical=True),
        "lap_time_range": InRange("lap_time", *LAP_SECONDS_RANGE),
        "lap_positive": Positive(lap_column),
    }


SUITES: dict[str, dict[str, Rule]] = {
    "laps_all": _build_lap_suite("driver_id", "lap"),
    "session_laps": {
        **_build_lap_suite("driver", "lap_number"),
        "compound_valid": OneOf("compound", VALID_COMPOUNDS),
    },
    "telemetry_all": {
        "speed_range": InRange("speed", *CHANNEL_RANGES["speed"]),
        "throttle_range": InRange("throttle", *CHANNEL_RANGES["throttle"]),
        "gear_range": InRange("n_gear", *CHANNEL_RANGES["n_gear"]),
        "rpm_range": InRange("rpm", *CHANNEL_RANGES["rpm"]),
    },
    "race_results": {"position_range": InRange("position", *POSITION_RANGE)},
    "pit_stops": {
        "duration_range": InRange("duration", *STOP_SECONDS_RANGE),
        "driver_not_null": NotNull("driver_id"),
    },
}


def _check_duplicate_positions(results: DataFrame) -> DataFrame:
    position_counts = results.groupBy(*RACE_KEY, "position").count()
    duplicate_count = F.coalesce(
        F.sum(F.when(F.col("position").isNotNull(), F.col("count") - 1)), F.lit(0)
    )
    return position_counts.agg(
        F.lit("duplicate_positions").alias("check_name"),
        (duplicate_count == 0).alias("passed"),
        F.lit(False).alias("critical"),
        duplicate_count.alias("failed_rows"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"),
    )


def run_suite(df: DataFrame, dataset: str) -> DataFrame:
    """Run the dataset's validation suite and return one row per check. Input rows are not deduplicated."""
    suite = SUITES[dataset]
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    parsed = df.withColumns(
        {
            name: time_text_to_seconds(name)
            for name in string_columns
            if name in _TIME_COLUMNS
        }
    )
    check_name = F.element_at(F.lit(list(suite)), F.col("rule_no").cast("int"))
    checks = evaluate_rules(parsed, list(suite.values())).select(
        check_name.alias("check_name"),
        "passed",
        "critical",
        "failed_rows",
        "total_rows",
    )
    if dataset == "race_results" and {*RACE_KEY, "position"} <= set(df.columns):
        checks = checks.union(_check_duplicate_positions(df))
    return checks.select(F.lit(dataset).alias("dataset"), "*")
