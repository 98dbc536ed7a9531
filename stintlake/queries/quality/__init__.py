"""Data quality queries: validation, profiling, anomalies, bias and freshness."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.racing import (
    CHANNEL_RANGES,
    LAP_SECONDS_RANGE,
    SESSION_LAP_KEY,
    VALID_COMPOUNDS,
)
from stintlake.operators import (
    anomalies,
    bias,
    expectations,
    freshness,
    profiling,
    records,
)
from stintlake.operators.expectations import (
    HasColumns,
    InRange,
    NotNull,
    OneOf,
    Positive,
)
from stintlake.plans import quality
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import generate_output_path

# Example user-supplied rules. Rules that don't match the table schema are reported as failed and never abort validation.
LAP_FEATURE_RULES = (
    HasColumns(["race_id", "driver_id", "fuel_remaining"]),
    NotNull("lap_time_ms"),
    InRange("lap_time_ms", 30_000, 300_000),
    InRange("position", 1, 24),
    InRange("fuel_remaining", 0, 150),
    OneOf("tire_compound", VALID_COMPOUNDS),
    Positive("tire_age_laps"),
    InRange("tire_compound", 1, 5),
)

PROFILED_TABLES = ("laps_all", "telemetry_all", "race_results", "pit_stops")
QUALITY_RANGES_BY_TABLE = {
    "laps_all": {},
    "session_laps": {"lap_time": LAP_SECONDS_RANGE},
    "telemetry_all": CHANNEL_RANGES,
}


def _run_record_validation(df: DataFrame, schema: records.RecordSchema) -> DataFrame:
    return quality.validate_records(
        df, schema, generate_output_path(df.sparkSession, "records")
    )


def validation_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the built-in validation suites on the lake tables and return the result of each check."""
    return quality.run_validation(
        spark, data_dir, generate_output_path(spark, "validation")
    ).rows


def column_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training store's laps against a list of column rules."""
    return expectations.evaluate_rules(
        Lake(spark, data_dir).read("lap_features"), LAP_FEATURE_RULES
    )


def duplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finishing positions that appear in more than one result row of the same race."""
    return expectations.find_duplicate_positions(
        Lake(spark, data_dir).read("race_results")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake column: nulls, numeric statistics, and distinct and most frequent values."""
    tables = {name: Lake(spark, data_dir).read(name) for name in PROFILED_TABLES}
    return quality.write_profiles(tables, generate_output_path(spark, "profile"))


def approx_telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and distinct counts for the telemetry channels per season."""
    return profiling.compute_approx_channel_stats(
        Lake(spark, data_dir).read("telemetry_all")
    )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lap and telemetry table on completeness, validity and duplicates."""
    lake = Lake(spark, data_dir)
    table_scores = (
        profiling.score_table_quality(lake.read(name), ranges).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, ranges in QUALITY_RANGES_BY_TABLE.items()
    )
    return reduce(DataFrame.union, table_scores)


def sanitize_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove empty rows, surrounding whitespace, blank values and exact duplicates from the telemetry."""
    return quality.sanitize_table(
        Lake(spark, data_dir).read("telemetry_all"),
        generate_output_path(spark, "sanitize"),
    )


def race_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and failed columns for each race record."""
    return _run_record_validation(
        Lake(spark, data_dir).read_as_stored("races"), records.race_schema()
    )


def driver_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and failed columns for each driver record."""
    return _run_record_validation(
        Lake(spark, data_dir).read_as_stored("drivers"), records.driver_schema()
    )


def telemetry_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live feed's validation in batch mode for backfills, returning one result per archived message."""
    return _run_record_validation(
        Lake(spark, data_dir).read_as_stored("live_telemetry").distinct(),
        records.message_schema(),
    )


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether there is enough data to start a training run."""
    return quality.check_readiness(
        spark, data_dir, generate_output_path(spark, "readiness")
    ).rows


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each anomaly type found in the lake, with the exit status that gates downstream jobs."""
    report = quality.report_anomalies(
        spark, data_dir, generate_output_path(spark, "anomalies")
    )
    return report.rows.withColumn("exit_status", F.lit(report.status).cast("bigint"))


def lap_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find laps more than three standard deviations from their circuit's mean lap time."""
    return anomalies.find_outlier_laps(Lake(spark, data_dir).read("session_laps"))


def sessions_without_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find races that have timed laps but no telemetry."""
    lake = Lake(spark, data_dir)
    return anomalies.find_races_without_telemetry(
        lake.read("laps_all"), lake.read("telemetry_all")
    )


def result_pit_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classified driver's logged pit stops and check whether the count is plausible."""
    lake = Lake(spark, data_dir)
    return anomalies.count_stops_per_result(
        lake.read("race_results"), lake.read("pit_stops")
    )


def slice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each lap with its era, team tier, circuit type and weather."""
    laps = Lake(spark, data_dir).read("session_laps")
    return laps.select(
        *SESSION_LAP_KEY,
        *(label.alias(name) for name, label in bias.slice_columns(laps).items()),
    )


def bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of laps by era, team tier, circuit type and weather."""
    return quality.report_bias(spark, data_dir, generate_output_path(spark, "bias"))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of race laps and the age of the latest load for each day of 2024."""
    lake = Lake(spark, data_dir)
    date_range = (date(2024, 1, 1), date(2024, 12, 31))
    return freshness.compute_daily_freshness(
        lake.read("lap_features"), lake.read("races"), *date_range
    )
