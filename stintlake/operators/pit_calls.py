"""Evaluate the timing of the pit model's recommendations against actual pit stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.sources.workspace import materialize

TOLERANCE_LAPS = 2
TIMING_TARGET = 0.7

_DRIVER_RACE_KEYS = ("race_id", "driver_id")


def evaluate_pit_call_timing(
    scores: DataFrame, tolerance: int = TOLERANCE_LAPS, target: float = TIMING_TARGET
) -> DataFrame:
    """Count pit calls and actual stops per race and driver, and how many of each match within ``tolerance`` laps.

    Consecutive recommendations count as one call, on their first lap. Every row also includes the overall fraction of
    matched stops (``timing_accuracy``) and matched calls (``call_precision``), and whether the former meets ``target``.
    """

    def collect_laps(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("lap_number"))))

    def count_matches(laps_col: str, other_laps_col: str) -> Column:
        matched_laps = F.filter(
            laps_col,
            lambda lap: F.exists(
                other_laps_col, lambda other: F.abs(lap - other) <= tolerance
            ),
        )
        return F.size(matched_laps).cast("bigint")

    is_recommended = F.col("recommend_pit") == 1
    prev_recommended = F.lag(is_recommended, default=False).over(
        Window.partitionBy(*_DRIVER_RACE_KEYS).orderBy("lap_number")
    )
    grouped = scores.withColumn("is_call", is_recommended & ~prev_recommended).groupBy(
        *_DRIVER_RACE_KEYS
    )
    aggregated = grouped.agg(
        collect_laps(is_recommended).alias("recommended_laps"),
        collect_laps(F.col("pit_label") == 1).alias("stop_laps"),
        collect_laps(F.col("is_call")).alias("call_laps"),
        F.count_if("is_call").alias("calls"),
        F.count_if(F.col("pit_label") == 1).alias("stops"),
    )
    match_counts = {
        "calls_matched": count_matches("call_laps", "stop_laps"),
        "stops_matched": count_matches("stop_laps", "call_laps"),
    }
    driver_stats = materialize(aggregated.withColumns(match_counts).drop("call_laps"))
    match_rates = (
        F.try_divide(F.sum(f"{name}_matched"), F.sum(name))
        for name in ("stops", "calls")
    )
    accuracy, precision = (
        F.lit(rate).cast("double") for rate in driver_stats.agg(*match_rates).first()
    )
    meets_target = F.coalesce(accuracy >= target, F.lit(False))
    return driver_stats.withColumns(
        {
            "timing_accuracy": accuracy,
            "call_precision": precision,
            "meets_target": meets_target,
        }
    )
