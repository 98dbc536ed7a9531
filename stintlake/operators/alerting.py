"""Detect runs of consecutive minutes in which a metric exceeds a threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import record


@dataclass(frozen=True)
class AlertRule:
    """Alert when ``measure`` is strictly above ``limit`` for at least ``minutes`` consecutive minutes."""

    name: str
    measure: str
    limit: float
    minutes: int


def _merge_adjacent_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge contiguous runs of the same rule within each ``partition_cols`` group."""
    group_keys = ["rule_name", "needed", *partition_cols]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("first_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_duration = F.make_dt_interval(
        mins=F.coalesce(F.sum("minutes").over(preceding_window), F.lit(0)).cast("int")
    )
    # Gaps and islands: subtracting the total duration of earlier runs gives contiguous runs the same timestamp.
    return (
        runs.withColumn("island", F.col("first_minute") - prior_duration)
        .groupBy(*group_keys, "island")
        .agg(
            F.min("first_minute").alias("first_minute"),
            F.sum("minutes").alias("minutes"),
            F.sum("events").alias("events"),
            F.max("peak").alias("peak"),
        )
    )


def find_breach_runs(
    minute_metrics: DataFrame, rules: Sequence[AlertRule], count_col: str
) -> DataFrame:
    """Return one row per rule and run, with ``first_minute``, ``minutes``, summed ``count_col``, ``peak`` and ``fired``.

    Runs are computed per day and then merged across midnight, so no single task sorts all minutes of a rule.
    """
    rule_structs = (
        record(
            rule_name=rule.name,
            needed=rule.minutes,
            limit=float(rule.limit),
            peak=F.col(rule.measure),
        )
        for rule in rules
    )
    breaches = minute_metrics.select(
        F.col("minute_start").alias("first_minute"),
        F.col("minute_start").cast("date").alias("day"),
        F.lit(1).alias("minutes"),
        F.col(count_col).alias("events"),
        F.inline(F.array(*rule_structs)),
    ).filter(F.col("peak") > F.col("limit"))
    fired = (F.col("minutes") >= F.col("needed")).alias("fired")
    runs = _merge_adjacent_runs(_merge_adjacent_runs(breaches, "day"))
    return runs.select(
        "rule_name",
        "first_minute",
        "minutes",
        F.col("events").alias(count_col),
        "peak",
        fired,
    )
