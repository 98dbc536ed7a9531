"""Pipelines from landed files to lake tables and race state: a weekly run with quality checks, and a post-race run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.racing import RACE_KEY
from stintlake.operators.anomalies import MISSING_DRIVER
from stintlake.operators.bias import with_lap_context
from stintlake.plans import ingestion
from stintlake.plans.ledger import LOAD_NO_COLUMN, LOAD_UNIT_KEYS, IngestionLedger
from stintlake.plans.progress import RunCheckpoint, new_run_id
from stintlake.plans.quality import QualityReport, report_anomalies, report_slices
from stintlake.plans.state_store import StateStore
from stintlake.session import map_concurrently
from stintlake.sources.lake import Lake
from stintlake.sources.landing import Landing, open_landing
from stintlake.sources.workspace import create_small_dataframe


def _sum_column(rows: DataFrame, name: str) -> int:
    return rows.agg(F.sum(name)).first()[0] or 0


def refresh_lake(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_id: str | None = None,
) -> QualityReport:
    """Ingest newly landed files, check the lake for anomalies, then update race state and the bias report.

    Tables are written to ``lake``, ``exports`` and ``features`` under the output folder, and reports to ``reports``.
    Timed laps without a driver stop the run after the anomaly report, with status 2; no other finding is blocking.
    Every stage is idempotent, and passing an interrupted run's ``run_id`` skips its completed stages.
    """
    landing = open_landing(spark, input_folder)
    if landing.is_empty():
        raise FileNotFoundError(f"No raw files have landed in {input_folder}")
    lake = Lake(spark, f"{output_folder}/lake")
    reports_folder = f"{output_folder}/reports"
    checkpoint = RunCheckpoint(spark, f"{output_folder}/runs/{run_id or new_run_id()}")

    def load_sessions() -> int:
        ingestion.load_sessions(landing, lake)
        return ingestion.read_session_durations(lake).count()

    def convert_exports() -> int:
        return _sum_column(
            ingestion.convert_exports(spark, input_folder, f"{output_folder}/exports"),
            "row_count",
        )

    def count_laps_without_driver() -> int:
        ingestion.refresh_session_laps(lake)
        findings_df = report_anomalies(spark, lake.folder, reports_folder).rows
        is_blocking = (F.col("dataset") == "laps_all") & (
            F.col("check_name") == MISSING_DRIVER
        )
        return _sum_column(findings_df.filter(is_blocking), "finding_count")

    def build_features() -> int:
        store = StateStore(spark, f"{output_folder}/features")
        store.catch_up(lake.folder)
        return store.read().count()

    def analyse_bias() -> int:
        laps_df = with_lap_context(
            *map(lake.read, ("laps_all", "race_results", "session_laps"))
        )
        return _sum_column(
            report_slices(laps_df, "laps_all", reports_folder).filter(
                F.col("dimension") == "era"
            ),
            "row_count",
        )

    stages = {
        "ingest_history": lambda: _sum_column(
            ingestion.ingest_history(spark, input_folder, lake.folder), "row_count"
        ),
        "ingest_sessions": load_sessions,
        "convert": convert_exports,
        "detect_anomalies": count_laps_without_driver,
        "build_features": build_features,
        "bias_analysis": analyse_bias,
    }

    def run_stages(*names: str) -> dict[str, int]:
        return dict(
            zip(
                names,
                map_concurrently(
                    spark, lambda name: checkpoint.once(name, stages[name]), names
                ),
            )
        )

    counts = run_stages("ingest_history", "ingest_sessions", "convert") | run_stages(
        "detect_anomalies"
    )
    is_blocked = counts["detect_anomalies"] > 0
    if not is_blocked:
        counts |= run_stages("build_features", "bias_analysis")
    statuses = dict.fromkeys(counts, "ok") | {
        "detect_anomalies": "failed" if is_blocked else "ok"
    }
    rows = (
        {
            "stage": name,
            "status": statuses.get(name, "skipped"),
            "row_count": counts.get(name),
        }
        for name in stages
    )
    return QualityReport(
        create_small_dataframe(
            spark, rows, "stage string, status string, row_count bigint"
        ),
        2 if is_blocked else 0,
    )


def load_new_files(landing: Landing, lake: Lake, store: StateStore) -> None:
    """Load newly landed files and recompute the affected races. Nothing is written if there are no new files."""
    loaders = ingestion.load_history, ingestion.load_sessions
    map_concurrently(lake.spark, lambda loader: loader(landing, lake), loaders)
    ingestion.refresh_session_laps(lake)
    store.catch_up(lake.folder)


def summarize_loaded_datasets(lake: Lake, store: StateStore) -> DataFrame:
    """Return the ``feed``, latest load number, and file, row and state vector counts per loaded race and dataset."""

    def summarize_feed(feed: str, stored_df: DataFrame, prefix: str) -> DataFrame:
        loads_df = (
            IngestionLedger(lake, feed)
            .read()
            .groupBy(*LOAD_UNIT_KEYS)
            .agg(
                F.count("*").alias("files"), F.max(LOAD_NO_COLUMN).alias(LOAD_NO_COLUMN)
            )
        )
        counts_df = loads_df.join(
            stored_df.groupBy(*LOAD_UNIT_KEYS).agg(F.count("*").alias("row_count")),
            list(LOAD_UNIT_KEYS),
            "left",
        )
        return counts_df.withColumns(
            {"dataset": F.concat(F.lit(prefix), "dataset"), "feed": F.lit(feed)}
        )

    summary_df = summarize_feed("history", ingestion.read_history_row_keys(lake), "")
    summary_df = summary_df.union(
        summarize_feed("sessions", ingestion.read_session_durations(lake), "session_")
    )
    state_counts_df = (
        store.read().groupBy(*RACE_KEY).agg(F.count("*").alias("state_rows"))
    )
    return summary_df.join(state_counts_df, list(RACE_KEY), "left").fillna(
        0, ["row_count", "state_rows"]
    )


def refresh_after_race(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Incrementally load newly landed race files, rebuild the affected races, and return a summary of the lake.

    Updates the same ``lake`` and ``features`` folders as the weekly run, but skips the checks and reports.
    """
    lake = Lake(spark, f"{output_folder}/lake")
    store = StateStore(spark, f"{output_folder}/features")
    load_new_files(open_landing(spark, input_folder), lake, store)
    return summarize_loaded_datasets(lake, store)
