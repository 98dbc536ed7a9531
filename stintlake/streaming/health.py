"""Lag, throughput and error rate metrics for the live feed, with alerts on sustained threshold breaches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stintlake.functions.columns import indicator
from stintlake.functions.times import minute_start, seconds_between
from stintlake.operators.alerting import AlertRule, find_breach_runs
from stintlake.sources.tables import Table, partition_by_day
from stintlake.streaming.runner import StreamOptions, merge_partial_aggregates
from stintlake.streaming.telemetry import (
    start_message_stream,
    create_empty_message_batch,
)

HEALTH_COLUMNS = (
    "minute_start",
    "messages",
    "per_second",
    "failed",
    "error_rate",
    "mean_lag_s",
    "max_lag_s",
)

ALERT_RULES = (
    AlertRule("lag_warning", "mean_lag_s", limit=60, minutes=5),
    AlertRule("lag_critical", "mean_lag_s", limit=300, minutes=1),
    AlertRule("error_warning", "error_rate", limit=0.01, minutes=10),
    AlertRule("error_critical", "error_rate", limit=0.05, minutes=1),
)


def _aggregate_by_minute(parts: DataFrame) -> DataFrame:
    """Aggregate counts and lag by minute. The output can be re-aggregated by this same function."""
    message_count, failed_count, lag_count, total_lag = map(
        F.sum, ("messages", "failed", "timed", "total_lag_s")
    )
    return parts.groupBy("minute_start").agg(
        message_count.alias("messages"),
        (message_count / 60).alias("per_second"),
        failed_count.alias("failed"),
        (failed_count / message_count).alias("error_rate"),
        F.try_divide(total_lag.cast("double"), lag_count).alias("mean_lag_s"),
        F.max("max_lag_s").alias("max_lag_s"),
        lag_count.alias("timed"),
        total_lag.cast("decimal(38,6)").alias("total_lag_s"),
    )


def compute_minute_health(messages_df: DataFrame) -> DataFrame:
    """Compute :data:`HEALTH_COLUMNS` per minute of broker arrival time, plus the sum and count for the mean lag.

    Lag is the broker timestamp minus the car timestamp, so clock skew can make it negative.
    """
    lag = seconds_between("sampled_at", "published_at")
    message_metrics = {
        "minute_start": minute_start("published_at"),
        "messages": F.lit(1),
        "failed": indicator(~F.col("is_valid")),
        "max_lag_s": lag.cast("double"),
        "timed": indicator(lag.isNotNull()),
        "total_lag_s": lag,
    }
    return _aggregate_by_minute(messages_df.withColumns(message_metrics))


def alerts(health_df: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES) -> DataFrame:
    """Return one row per rule and run of consecutive minutes above its threshold that is long enough to fire."""
    return (
        find_breach_runs(health_df, rules, "messages")
        .filter("fired")
        .select("rule_name", "first_minute", "minutes", "peak")
    )


def get_health_table(spark: SparkSession, output_folder: str) -> Table:
    """Return the health metrics table, which has one row per minute."""
    return Table(
        spark,
        f"{output_folder}/stream_health",
        ["minute_start"],
        folders=partition_by_day("minute_start"),
    )


def get_alert_table(spark: SparkSession, output_folder: str) -> Table:
    """Return the stream health alert table."""
    return Table(spark, f"{output_folder}/stream_alerts")


def start_health_monitor(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
    rules: Sequence[AlertRule] = ALERT_RULES,
) -> StreamingQuery:
    """Start a stream that updates the health table and, unless ``rules`` is empty, the alert table.

    A late message can extend, split or cancel a breach, so alerts are recomputed from the stored per-minute metrics.
    """
    health_table = get_health_table(spark, output_folder)
    alert_table = get_alert_table(spark, output_folder)

    def write_batch(messages_df: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            health_table,
            compute_minute_health(messages_df),
            ["minute_start"],
            _aggregate_by_minute,
            batch_id,
        )
        if rules:
            alert_table.overwrite(alerts(health_table.read(), rules))

    health_table.create(compute_minute_health(create_empty_message_batch(spark)).schema)
    if rules:
        alert_table.create(alerts(health_table.read(), rules).schema)
    return start_message_stream(
        spark, feed_folder, f"{health_table.path}_progress", write_batch, options
    )
