"""Streaming job that maintains alerts on model serving latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stintlake.functions.times import minute_start
from stintlake.operators.alerting import AlertRule, find_breach_runs
from stintlake.sources.lake import Lake
from stintlake.sources.tables import Table, partition_by_day
from stintlake.streaming.runner import StreamOptions, merge_partial_aggregates, start

LATENCY_RULES = (
    AlertRule("p99_page", "p99_ms", limit=600, minutes=5),
    AlertRule("p99_rollback", "p99_ms", limit=800, minutes=2),
    AlertRule("p50_investigate", "p50_ms", limit=300, minutes=10),
    AlertRule("max_log", "max_ms", limit=5000, minutes=1),
)

_MINUTE_KEY = ["minute_start"]


def _build_latency_histogram(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*_MINUTE_KEY, "latency_ms").agg(
        F.sum("requests").alias("requests")
    )


def compute_minute_latency(histogram_df: DataFrame) -> DataFrame:
    """Compute per-minute request counts and exact percentiles from a histogram of ``requests`` by ``latency_ms``."""
    minute_window = Window.partitionBy(*_MINUTE_KEY)
    cumulative_count = F.sum("requests").over(minute_window.orderBy("latency_ms"))
    total_count = F.sum("requests").over(minute_window)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("so_far") >= percent * F.col("overall"), F.col("latency_ms")
            )
        )

    metrics = {
        "requests": F.sum("requests"),
        "p50_ms": percentile(50),
        "p99_ms": percentile(99),
    }
    grouped = histogram_df.withColumns(
        {"so_far": cumulative_count, "overall": total_count}
    ).groupBy(*_MINUTE_KEY)
    return grouped.agg(
        *(expr.alias(name) for name, expr in metrics.items()),
        F.max("latency_ms").alias("max_ms"),
    )


def get_latency_alert_table(spark: SparkSession, output_folder: str) -> Table:
    """Return the latency alert table: one row per rule and threshold breach, including those too short to fire."""
    return Table(spark, f"{output_folder}/latency_alerts")


def start_latency_monitor(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
    rules: Sequence[AlertRule] = LATENCY_RULES,
) -> StreamingQuery:
    """Start a stream that updates the table from :func:`get_latency_alert_table` with live requests across all models.

    Each minute is stored as a latency histogram, so a late request just increments a count. Percentiles are
    recomputed only for the minutes affected by a batch.
    """
    predictions_df = Lake(spark, feed_folder).read_stream(
        "prediction_log", options.files_per_batch
    )
    requests_df = predictions_df.filter(
        (F.col("phase") == "live") & F.col("latency_ms").isNotNull()
    ).select(
        minute_start("predicted_at").alias("minute_start"),
        "latency_ms",
        F.lit(1).cast("long").alias("requests"),
    )
    histogram_table, metrics_table = (
        Table(
            spark,
            f"{output_folder}/{name}",
            _MINUTE_KEY,
            folders=partition_by_day("minute_start"),
        )
        for name in ("latency_counts", "latency_minutes")
    )
    alert_table = get_latency_alert_table(spark, output_folder)

    def compute_alerts() -> DataFrame:
        return find_breach_runs(
            metrics_table.read(), rules, "requests"
        ).withColumnRenamed("peak", "peak_ms")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            histogram_table,
            _build_latency_histogram(batch_df),
            _MINUTE_KEY,
            _build_latency_histogram,
            batch_id,
        )
        affected_minutes_df = batch_df.select(*_MINUTE_KEY).distinct()
        metrics_table.replace(
            compute_minute_latency(
                histogram_table.read_near(affected_minutes_df).join(
                    affected_minutes_df, _MINUTE_KEY
                )
            )
        )
        alert_table.overwrite(compute_alerts())

    histogram_table.create(requests_df.schema)
    metrics_table.create(compute_minute_latency(histogram_table.read()).schema)
    alert_table.create(compute_alerts().schema)
    return start(requests_df, write_batch, f"{alert_table.path}_checkpoint", options)
