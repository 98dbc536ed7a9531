"""Data quality jobs that check the lake and write a report. Reports have one entry per check, never per data row."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.operators import (
    anomalies,
    bias,
    conform,
    drift,
    monitoring,
    profiling,
    records,
    suites,
)
from stintlake.session import map_concurrently, run_concurrently
from stintlake.sources import files
from stintlake.sources.lake import Lake
from stintlake.sources.landing import open_landing
from stintlake.sources.tables import Table
from stintlake.sources.workspace import create_small_dataframe

log = logging.getLogger(__name__)

ANOMALY_TABLES = ("laps_all", "session_laps", "telemetry_all", "pit_stops")
MAX_ERROR_SAMPLES = 10
MIN_TRAINING_RACES = 500

_FINDING_SCHEMA = """dataset string, check_name string, severity string, finding_count bigint,
    min_value double, max_value double, detail string"""
_READINESS_SCHEMA = """race_rows bigint, lap_rows bigint, telemetry_rows bigint, driver_rows bigint,
    min_races bigint, passed boolean, telemetry_available boolean"""


@dataclass(frozen=True)
class QualityReport:
    """A job's findings and the exit status to report to the scheduler."""

    rows: DataFrame
    status: int


def _collect_as_dicts(report_df: DataFrame) -> list[dict]:
    return [row.asDict() for row in report_df.collect()]


def write_profiles(tables: Mapping[str, DataFrame], output_folder: str) -> DataFrame:
    """Profile the tables and write each table's schema and statistics to a separate JSON file."""
    profile_df = profiling.profile_tables(tables)
    spark = profile_df.sparkSession
    column_stats = _collect_as_dicts(profile_df)
    for name, df in tables.items():
        report = {
            "schema": dict(df.dtypes),
            "statistics": {
                entry["column_name"]: entry
                for entry in column_stats
                if entry["table_name"] == name
            },
        }
        files.write_json(spark, f"{output_folder}/statistics/{name}.json", report)
    return create_small_dataframe(spark, column_stats, profile_df.schema)


def run_validation(
    spark: SparkSession, lake_folder: str, output_folder: str
) -> QualityReport:
    """Run each table's validation suite and write its statistics. The status is 1 on any critical failure.

    A missing table is a warning; an unreadable table is a critical failure.
    """
    lake = Lake(spark, lake_folder)

    def build_failed_check(dataset: str, check_name: str, critical: bool) -> list[dict]:
        counts = {"failed_rows": 0, "total_rows": 0}
        return [
            {
                "dataset": dataset,
                "check_name": check_name,
                "passed": False,
                "critical": critical,
                **counts,
            }
        ]

    def validate_dataset(dataset: str) -> tuple[DataFrame | None, list[dict]]:
        if not lake.has(dataset):
            log.warning("Table %s is missing from %s", dataset, lake_folder)
            return None, build_failed_check(dataset, "table_present", critical=False)
        try:
            df = lake.read_as_stored(dataset)
            return df, _collect_as_dicts(suites.run_suite(df, dataset))
        except (PySparkException, Py4JJavaError):
            log.exception("Table %s cannot be read", dataset)
            return None, build_failed_check(dataset, "table_readable", critical=True)

    results = dict(
        zip(suites.SUITES, map_concurrently(spark, validate_dataset, suites.SUITES))
    )
    readable_tables = {
        dataset: df for dataset, (df, _) in results.items() if df is not None
    }
    if readable_tables:
        write_profiles(readable_tables, output_folder)
    checks = [
        check for _, dataset_checks in results.values() for check in dataset_checks
    ]
    failed = [check for check in checks if not check["passed"]]
    critical_count = sum(check["critical"] for check in failed)
    totals = {
        "checks": len(checks),
        "passed": len(checks) - len(failed),
        "failed": len(failed),
        "critical": critical_count,
    }
    status = 1 if critical_count else 0
    report = {"status": status, "totals": totals, "checks": checks}
    files.write_json(spark, f"{output_folder}/validation_report.json", report)
    return QualityReport(
        create_small_dataframe(spark, checks, suites.CHECK_SCHEMA), status
    )


def report_anomalies(
    spark: SparkSession, lake_folder: str, output_folder: str
) -> QualityReport:
    """Detect anomalies in the available tables. The status is 2 on errors, 1 on warnings and 0 otherwise."""
    lake = Lake(spark, lake_folder)
    tables = {name: lake.read(name) for name in ANOMALY_TABLES if lake.has(name)}
    findings = _collect_as_dicts(anomalies.find_anomalies(tables)) if tables else []
    findings.sort(
        key=lambda finding: (
            finding["severity"],
            finding["dataset"],
            finding["check_name"],
        )
    )
    totals = Counter({"ERROR": 0, "WARNING": 0})
    totals.update(finding["severity"] for finding in findings)
    status = 2 if totals["ERROR"] else 1 if totals["WARNING"] else 0
    report = {"status": status, "totals": totals, "findings": findings}
    files.write_json(spark, f"{output_folder}/anomaly_report.json", report)
    return QualityReport(
        create_small_dataframe(spark, findings, _FINDING_SCHEMA), status
    )


def report_bias(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    candidates: Iterable[str] = ("session_laps", "race_results"),
    rules: bias.SliceRules = bias.SliceRules(),
) -> DataFrame:
    """Report representation by era, team tier, circuit type and weather, and flag underrepresented slices.

    Uses the first table in ``candidates`` that exists in the lake.
    """
    lake = Lake(spark, lake_folder)
    table_name = next(filter(lake.has, candidates), None)
    if table_name is None:
        raise FileNotFoundError(f"{lake_folder} has neither laps nor results")
    return report_slices(
        lake.read_as_stored(table_name), table_name, output_folder, rules
    )


def report_slices(
    df: DataFrame,
    table_name: str,
    output_folder: str,
    rules: bias.SliceRules = bias.SliceRules(),
) -> DataFrame:
    """Write the bias report for ``df``, labelled with ``table_name``, and return the slice statistics."""
    spark = df.sparkSession
    slices_df = bias.with_bias_flags(bias.compute_slice_statistics(df, rules))
    entries = sorted(
        _collect_as_dicts(slices_df),
        key=lambda entry: (entry["dimension"], entry["slice"]),
    )
    findings = [
        {"dimension": entry["dimension"], "slice": entry["slice"], "finding": finding}
        for entry in entries
        for finding in (
            entry["finding"],
            "high_missing" if entry["high_missing"] else None,
        )
        if finding
    ]
    report = {"table": table_name, "slices": entries, "findings": findings}
    files.write_json(spark, f"{output_folder}/bias_report.json", report)
    return create_small_dataframe(spark, entries, slices_df.schema)


def report_schema_drift(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write and return the columns added to or removed from each CSV feed, and report the count per feed."""
    changes_df = drift.column_changes(
        drift.get_feed_headers(open_landing(spark, input_folder))
    )
    stored_df = Table(spark, f"{output_folder}/column_changes").overwrite(changes_df)
    changes_per_feed = dict(sorted(stored_df.groupBy("feed").count().collect()))
    files.write_json(
        spark,
        f"{output_folder}/schema_drift_report.json",
        {"changes_per_feed": changes_per_feed},
    )
    return stored_df


def report_model_errors(
    spark: SparkSession, lake_folder: str, output_folder: str
) -> QualityReport:
    """Write each serving model's error and alert level per race and week. The status is 1 on any critical alert."""
    alerts_df = monitoring.compute_error_alerts(
        Lake(spark, lake_folder).read("prediction_log")
    )
    stored_df = Table(spark, f"{output_folder}/model_errors").overwrite(alerts_df)
    return QualityReport(stored_df, 0 if stored_df.filter("retrain").isEmpty() else 1)


def validate_records(
    df: DataFrame, schema: records.RecordSchema, output_folder: str
) -> DataFrame:
    """Write valid records, quarantine invalid ones, write a report, and return each record's validation result."""
    spark = df.sparkSession
    accepted_df, rejected_df = records.split_valid_invalid(
        records.with_validation_errors(df, schema), schema
    )
    valid_df, quarantined_df = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_folder}/valid").overwrite(accepted_df),
        lambda: Table(spark, f"{output_folder}/quarantine").overwrite(rejected_df),
    )
    samples_df = (
        quarantined_df.select(schema.key, "errors")
        .orderBy(schema.key, "errors")
        .limit(MAX_ERROR_SAMPLES)
    )
    n_valid, n_invalid, errors = run_concurrently(
        spark,
        valid_df.count,
        quarantined_df.count,
        lambda: _collect_as_dicts(samples_df),
    )
    totals = {
        "total": n_valid + n_invalid,
        "valid": n_valid,
        "invalid": n_invalid,
        "valid_share": n_valid / (n_valid + n_invalid) if n_valid else 0.0,
    }
    files.write_json(
        spark, f"{output_folder}/report.json", {**totals, "sample_errors": errors}
    )
    return records.verdicts(valid_df, quarantined_df, schema.key)


def sanitize_table(df: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the sanitized rows, and report the number of duplicates removed.

    The stored table also records how many input rows each row represents, so the report needs no second pass
    over the input. An ``Observation`` would also work, but in Spark 4.1 it leaves the session unable to
    serialize newly fitted linear models.
    """
    spark, count_col = df.sparkSession, "_copies"
    stored_df = Table(spark, f"{output_folder}/sanitized").overwrite(
        conform.sanitize(df, count_as=count_col)
    )
    output_count, input_count = stored_df.agg(F.count("*"), F.sum(count_col)).first()
    totals = {
        "rows": output_count,
        "duplicates_removed": (input_count or 0) - output_count,
    }
    files.write_json(spark, f"{output_folder}/report.json", totals)
    return stored_df.drop(count_col)


def check_readiness(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    min_races: int = MIN_TRAINING_RACES,
) -> QualityReport:
    """Check whether there is enough data to train. The row count manifest is written only on success (status 0)."""
    lake = Lake(spark, lake_folder)
    tables = {
        "race_rows": "races",
        "lap_rows": "lap_features",
        "telemetry_rows": "telemetry_all",
        "driver_rows": "drivers",
    }
    counts = dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: lake.read_or_empty(name).count(), tables.values()
            ),
        )
    )
    passed = counts["race_rows"] >= min_races and counts["lap_rows"] > 0
    report = {
        **counts,
        "min_races": min_races,
        "passed": passed,
        "telemetry_available": counts["telemetry_rows"] > 0,
    }
    if passed:
        files.write_json(spark, f"{output_folder}/readiness.json", report)
    return QualityReport(
        create_small_dataframe(spark, [report], _READINESS_SCHEMA), 0 if passed else 1
    )
