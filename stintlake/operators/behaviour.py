"""Driver profiles: aggression, consistency, pressure response and tyre management."""

from __future__ import annotations

from operator import gt, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import record
from stintlake.functions.numbers import clamp_min
from stintlake.functions.racing import RACE_KEY
from stintlake.operators.lap_training import (
    race_lap_window,
    build_valid_laps_from_summaries,
    with_race_features,
)
from stintlake.operators.splits import TRAIN_END_YEAR
from stintlake.operators.telemetry import summarize_samples
from stintlake.sources.workspace import materialize

# Aggression is weighted 70% on mean throttle (rescaled from 0-100) and 30% on overtakes per lap.
THROTTLE_WEIGHT = 0.007
OVERTAKE_WEIGHT = 0.3

UNDER_PRESSURE_MS = 1000
CLEAR_AIR_MS = 3000

# Validation targets for later seasons. A driver's lap time standard deviation counts as accurate within 5%.
PROFILE_TARGETS = {
    "aggression_correlation": (gt, 0.7),
    "consistency_accuracy": (gt, 0.95),
    "pressure_mae_s": (lt, 0.05),
}
SPREAD_TOLERANCE = 0.05


def _with_wear_advantage(laps: DataFrame) -> DataFrame:
    """Add ``wear_advantage``, the teammates' mean tyre wear minus the driver's, on one lap per race, team and driver.

    Wear is the regression slope of lap time on tyre life. Window functions preserve the partitioning
    by race, so the whole profile is computed in a single pass over the laps.
    """
    driver_window = Window.partitionBy(*RACE_KEY, "team", "driver")
    team_window = Window.partitionBy(*RACE_KEY, "team")
    is_first_lap = F.col("lap_number") == F.min("lap_number").over(driver_window)
    is_measurable = F.col("team").isNotNull() & (
        F.min("tyre_life").over(driver_window) < F.max("tyre_life").over(driver_window)
    )
    wear_df = laps.withColumn(
        "wear",
        F.when(
            is_first_lap & is_measurable,
            F.regr_slope("lap_time", "tyre_life").over(driver_window),
        ),
    )
    teammate_wear = F.try_divide(
        F.sum("wear").over(team_window) - F.col("wear"),
        F.count("wear").over(team_window) - 1,
    )
    return wear_df.withColumn("wear_advantage", teammate_wear - F.col("wear"))


def _compute_driver_metrics(
    session_laps: DataFrame, samples: DataFrame, **group_exprs: Column
) -> DataFrame:
    """Aggregate metrics per driver, optionally also grouping by the named expressions in ``group_exprs``.

    The telemetry summaries are materialised so that telemetry is read only once.
    """
    group_keys = ["driver", *group_exprs]
    summaries = materialize(summarize_samples(samples))
    gap = F.col("cum_time_ms") - F.lag("cum_time_ms").over(
        race_lap_window().orderBy("cum_time_ms", "driver")
    )
    laps = with_race_features(build_valid_laps_from_summaries(session_laps, summaries))
    laps = _with_wear_advantage(laps.withColumn("gap_ms", gap))
    pressure_lap_time = F.avg(
        F.when(F.col("gap_ms") < UNDER_PRESSURE_MS, F.col("lap_time"))
    )
    clear_air_lap_time = F.avg(
        F.when(F.col("gap_ms") > CLEAR_AIR_MS, F.col("lap_time"))
    )
    lap_metrics = (
        laps.withColumns(group_exprs)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("laps"),
            F.avg("overtake_success").alias("overtake_rate"),
            F.stddev_samp("lap_time").alias("spread"),
            (pressure_lap_time - clear_air_lap_time).alias("slowdown"),
            F.avg("wear_advantage").alias("tire_management"),
        )
    )
    mean_throttle = F.try_divide(
        F.sum(F.col("mean_throttle") * F.col("throttle_samples")),
        F.sum("throttle_samples"),
    )
    throttle_metrics = (
        summaries.withColumns(group_exprs)
        .groupBy(*group_keys)
        .agg(mean_throttle.alias("throttle"))
    )
    aggression = THROTTLE_WEIGHT * F.col("throttle") + OVERTAKE_WEIGHT * F.col(
        "overtake_rate"
    )
    return lap_metrics.join(throttle_metrics, group_keys, "left").withColumn(
        "aggression", aggression
    )


def driver_profiles(session_laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one profile per driver with valid laps. Metrics with insufficient data are null."""
    return _compute_driver_metrics(session_laps, samples).select(
        "driver",
        "laps",
        "aggression",
        (1 / (1 + F.col("spread"))).alias("consistency"),
        clamp_min(1 - F.col("slowdown"), 0.0).alias("pressure_response"),
        "tire_management",
    )


def validate_profiles(
    session_laps: DataFrame, samples: DataFrame, train_end_year: int = TRAIN_END_YEAR
) -> DataFrame:
    """Validate profiles built from seasons up to and including ``train_end_year`` against later seasons.

    Returns one row per metric with its driver count, value, target and whether the target is met.
    """
    driver_metrics = _compute_driver_metrics(
        session_laps, samples, is_later=F.col("season") > train_end_year
    )
    metrics_struct = F.struct("aggression", "throttle", "spread", "slowdown")
    pivoted_df = driver_metrics.groupBy("driver").agg(
        F.max(F.when(~F.col("is_later"), metrics_struct)).alias("earlier"),
        F.max(F.when(F.col("is_later"), metrics_struct)).alias("later"),
    )
    aggression = F.col("earlier.aggression")
    throttle = F.col("later.throttle")
    corr_denominator = F.sqrt(
        F.regr_sxx(throttle, aggression) * F.regr_syy(throttle, aggression)
    )
    spread_error = F.abs(F.try_divide("earlier.spread", "later.spread") - 1)
    slowdown_error = F.abs(F.col("earlier.slowdown") - F.col("later.slowdown"))
    validation_metrics = {
        "aggression_correlation": (
            aggression + throttle,
            F.try_divide(F.regr_sxy(throttle, aggression), corr_denominator),
        ),
        "consistency_accuracy": (
            spread_error,
            F.avg((spread_error < SPREAD_TOLERANCE).cast("int")),
        ),
        "pressure_mae_s": (slowdown_error, F.avg(slowdown_error)),
    }

    def evaluate_metric(name: str) -> Column:
        (coverage_expr, value), (comparator, target) = (
            validation_metrics[name],
            PROFILE_TARGETS[name],
        )
        passed = F.coalesce(comparator(value, target), F.lit(False))
        return record(
            measure=name,
            drivers=F.count(coverage_expr),
            value=value,
            target=target,
            passed=passed,
        )

    return pivoted_df.agg(
        F.array(*map(evaluate_metric, validation_metrics)).alias("verdicts")
    ).select(F.inline("verdicts"))
