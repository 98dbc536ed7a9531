"""Monitoring queries on the prediction log of the deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlake.operators import monitoring
from stintlake.plans.quality import report_model_errors
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import generate_output_path


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).read("prediction_log")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the tyre, fuel and brake models, overall and per compound."""
    return monitoring.evaluate_regression_models(_read_prediction_log(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, error and accuracy of the pit scores against actual stops."""
    return monitoring.evaluate_pit_scores(_read_prediction_log(spark, data_dir))


def race_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute podium overlap, winner accuracy and rank correlation for the finishing-order predictions."""
    return monitoring.evaluate_finishing_order(_read_prediction_log(spark, data_dir))


def style_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the driving style predictions, with precision and recall."""
    return monitoring.compute_style_confusion_matrix(
        _read_prediction_log(spark, data_dir)
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly production error, flagging weeks more than 10% above its validation error."""
    return monitoring.detect_weekly_drift(_read_prediction_log(spark, data_dir))


def model_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each deployed model's error against its warning and critical thresholds after every race and week."""
    return report_model_errors(
        spark, data_dir, generate_output_path(spark, "errors")
    ).rows


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's weekly median and tail latency and the predictions that missed the 500 ms target."""
    return monitoring.compute_weekly_latency(_read_prediction_log(spark, data_dir))
