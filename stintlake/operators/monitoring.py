"""Performance monitoring for deployed models, computed from the prediction log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import indicator, lookup, record, total
from stintlake.functions.numbers import is_finite
from stintlake.functions.times import week_start
from stintlake.operators.advice import PIT_MODEL
from stintlake.operators.catalog import PODIUM_PLACES
from stintlake.operators.metrics import compute_binary_metrics, regression_metric_exprs
from stintlake.sources.workspace import materialize

# Absolute error tolerance per regression model, in milliseconds, kilograms and percentage points respectively.
TOLERANCES = {"tire_degradation": 50.0, "fuel_consumption": 0.5, "brake_bias": 1.0}

STYLE_CLASSES = ("CONSERVE", "BALANCED", "PUSH")
DRIFT_RATIO = 1.1
LATENCY_TARGET_MS = 500


@dataclass(frozen=True)
class ErrorThresholds:
    """Alert thresholds for a model: upper bounds for ``mae`` and ``rmse``, lower bounds for ``accuracy``.

    Accuracy is the fraction of predictions that are exact or have an absolute error below ``tolerance``.
    """

    metric: str
    warning: float
    critical: float | None = None
    tolerance: float = 0.0


ERROR_THRESHOLDS = {
    "tire_degradation": ErrorThresholds("mae", warning=60.0, critical=100.0),
    "fuel_consumption": ErrorThresholds("rmse", warning=0.7, critical=1.0),
    "brake_bias": ErrorThresholds("accuracy", warning=0.9, tolerance=1.0),
    "driving_style": ErrorThresholds("accuracy", warning=0.7),
}


def _filter_labelled_predictions(log: DataFrame) -> DataFrame:
    """Keep rows where both the predicted and actual values are finite."""
    return log.filter(is_finite("predicted") & is_finite("actual"))


def _absolute_error() -> Column:
    return F.abs(F.col("predicted") - F.col("actual"))


def evaluate_regression_models(
    log: DataFrame, tolerances: Mapping[str, float] = TOLERANCES
) -> DataFrame:
    """Compute error metrics for each regression model version, overall and per compound."""
    predictions = _filter_labelled_predictions(log).filter(
        F.col("model_name").isin(*tolerances)
    )
    scopes = F.array(
        record(scope="overall", tire_compound="ALL"),
        record(scope="compound", tire_compound=F.upper("tire_compound")),
    )
    within_tolerance = indicator(
        _absolute_error() < lookup(F.col("model_name"), tolerances)
    ).alias("close")
    return (
        predictions.select(
            "model_name",
            "model_version",
            "predicted",
            "actual",
            within_tolerance,
            F.inline(scopes),
        )
        .filter(F.col("tire_compound").isNotNull())
        .groupBy("model_name", "model_version", "scope", "tire_compound")
        .agg(
            *regression_metric_exprs("predicted", "actual"),
            F.avg("close").alias("within_tolerance"),
        )
    )


def evaluate_pit_scores(log: DataFrame) -> DataFrame:
    """Compute binary classification metrics for the pit model, per version and phase."""
    predictions = _filter_labelled_predictions(log).filter(
        (F.col("model_name") == PIT_MODEL) & F.col("actual").isin(0, 1)
    )
    return compute_binary_metrics(
        predictions, "predicted", "actual", ["model_version", "phase"]
    )


def evaluate_finishing_order(log: DataFrame) -> DataFrame:
    """Compute podium accuracy, winner accuracy and Spearman correlation per race, plus their overall means.

    Only the latest labelled prediction for each race and driver is used.
    """
    predictions = _filter_labelled_predictions(log).filter(
        F.col("model_name") == "race_outcome"
    )
    latest_record = F.max(
        F.struct("predicted_at", "prediction_id", "predicted", "actual")
    )
    latest_predictions = predictions.groupBy("race_id", "driver_id").agg(
        latest_record.alias("answer")
    )

    def rank_by(field: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy("race_id").orderBy(f"answer.{field}", "driver_id"))
            .cast("double")
        )

    ranked = latest_predictions.select(
        "race_id",
        rank_by("predicted").alias("forecast"),
        rank_by("actual").alias("real"),
    )
    worse_rank = F.greatest("forecast", "real")
    n_drivers = F.count("*").cast("double")
    sum_squared_rank_diffs = F.sum(F.pow(F.col("forecast") - F.col("real"), 2))
    race_metrics = materialize(
        ranked.groupBy("race_id").agg(
            F.count("*").alias("drivers"),
            (F.count_if(worse_rank <= PODIUM_PLACES) / PODIUM_PLACES).alias(
                "podium_accuracy"
            ),
            F.count_if(worse_rank == 1).alias("winner_correct"),
            (
                1
                - F.try_divide(
                    6 * sum_squared_rank_diffs, n_drivers * (n_drivers * n_drivers - 1)
                )
            ).alias("spearman"),
        )
    )
    overall = race_metrics.agg(
        F.avg("podium_accuracy").alias("overall_podium_accuracy"),
        F.avg("winner_correct").alias("overall_winner_accuracy"),
        F.avg("spearman").alias("overall_spearman"),
    ).first()
    return race_metrics.withColumns(
        {name: F.lit(value).cast("double") for name, value in overall.asDict().items()}
    )


def compute_style_confusion_matrix(log: DataFrame) -> DataFrame:
    """Compute the full 3x3 confusion matrix per style model version. Diagonal shares are recall and precision."""
    classes = range(len(STYLE_CLASSES))
    has_valid_classes = F.col("predicted").isin(*classes) & F.col("actual").isin(
        *classes
    )
    cell_counts = {
        (actual, predicted): F.count_if(
            (F.col("actual") == actual) & (F.col("predicted") == predicted)
        )
        for actual, predicted in product(classes, classes)
    }
    matrix = (
        record(
            actual_class=STYLE_CLASSES[actual],
            predicted_class=STYLE_CLASSES[predicted],
            laps=lap_count,
            share_of_actual=F.try_divide(
                lap_count, total(cell_counts[actual, label] for label in classes)
            ),
            share_of_predicted=F.try_divide(
                lap_count, total(cell_counts[label, predicted] for label in classes)
            ),
        )
        for (actual, predicted), lap_count in cell_counts.items()
    )
    accuracy = total(cell_counts[label, label] for label in classes) / F.count("*")
    return (
        log.filter((F.col("model_name") == "driving_style") & has_valid_classes)
        .groupBy("model_version")
        .agg(F.array(*matrix).alias("matrix"), accuracy.alias("accuracy"))
        .select("model_version", F.inline("matrix"), "accuracy")
    )


def detect_weekly_drift(log: DataFrame, ratio: float = DRIFT_RATIO) -> DataFrame:
    """Compute weekly live MAE per model version, flagging drift where it exceeds ``ratio`` times the validation MAE."""
    is_live = F.col("phase") == "live"
    live_week = F.when(is_live, week_start("predicted_at")).alias("week_start")
    period_metrics = (
        _filter_labelled_predictions(log)
        .filter(F.col("phase").isin("live", "validation"))
        .groupBy("model_name", "model_version", "phase", live_week)
        .agg(F.count("*").alias("n_samples"), F.avg(_absolute_error()).alias("mae"))
    )
    validation_mae = F.max(F.when(~is_live, F.col("mae"))).over(
        Window.partitionBy("model_name", "model_version")
    )
    return (
        period_metrics.withColumn("validation_mae", validation_mae)
        .filter(is_live)
        .select(
            *("model_name", "model_version", "week_start", "n_samples"),
            F.col("mae").alias("live_mae"),
            "validation_mae",
            F.coalesce(
                F.col("mae") > ratio * F.col("validation_mae"), F.lit(False)
            ).alias("drifted"),
        )
    )


def compute_error_alerts(
    log: DataFrame, thresholds: Mapping[str, ErrorThresholds] = ERROR_THRESHOLDS
) -> DataFrame:
    """Compute each monitored model version's live metric, alert ``level`` and ``retrain`` flag, per race and per week."""

    def lookup_setting(name: str) -> Column:
        return lookup(
            F.col("model_name"),
            {model: getattr(config, name) for model, config in thresholds.items()},
        )

    def breaches_threshold(severity: str) -> Column:
        excess = F.col("metric_value") - lookup_setting(severity)
        return F.when(F.col("metric") == "accuracy", excess < 0).otherwise(excess > 0)

    periods = F.array(
        record(scope="race", period=F.col("race_id").cast("string")),
        record(scope="week", period=week_start("predicted_at").cast("string")),
    )
    error, metric = _absolute_error(), F.col("metric")
    within_tolerance = indicator((error == 0) | (error < lookup_setting("tolerance")))
    mean = F.avg(
        F.when(metric == "mae", error)
        .when(metric == "rmse", error * error)
        .otherwise(within_tolerance)
    )
    predictions = _filter_labelled_predictions(log).filter(
        (F.col("phase") == "live") & F.col("model_name").isin(*thresholds)
    )
    level = (
        F.when(breaches_threshold("critical"), "critical")
        .when(breaches_threshold("warning"), "warning")
        .otherwise("ok")
    )
    return (
        predictions.select(
            "*", F.inline(periods), lookup_setting("metric").alias("metric")
        )
        .groupBy("model_name", "model_version", "scope", "period", "metric")
        .agg(F.count("*").alias("n_samples"), mean.alias("metric_value"))
        .withColumn(
            "metric_value",
            F.when(metric == "rmse", F.sqrt("metric_value")).otherwise(
                F.col("metric_value")
            ),
        )
        .withColumns({"level": level, "retrain": level == "critical"})
    )


def compute_weekly_latency(
    log: DataFrame, target_ms: int = LATENCY_TARGET_MS, rank_error: float = 0.0005
) -> DataFrame:
    """Compute exact counts of live and slow requests, and approximate latency percentiles, per model and week."""
    percentiles = F.percentile_approx(
        "latency_ms", [0.5, 0.95, 0.99], round(1 / rank_error)
    )
    return (
        log.filter((F.col("phase") == "live") & F.col("latency_ms").isNotNull())
        .groupBy("model_name", week_start("predicted_at").alias("week_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("latency_ms") >= target_ms).alias("slow_requests"),
            F.max("latency_ms").alias("max_ms"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )
