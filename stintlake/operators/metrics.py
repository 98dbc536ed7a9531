"""Exact evaluation metrics for any DataFrame of predicted and actual values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.numbers import has_distinct_values
from stintlake.operators.ordering import with_running_total

DECISION_THRESHOLD = 0.5


def regression_metric_exprs(predicted_col: str, actual_col: str) -> list[Column]:
    """Return aggregate expressions for ``n_samples``, ``mae``, ``rmse``, ``r2`` and ``mape_pct``.

    R squared is null when the actual values are constant, and MAPE excludes rows whose actual value is zero.
    """
    error = F.col(predicted_col) - F.col(actual_col)
    mse = F.avg(error * error)
    return [
        F.count("*").alias("n_samples"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            has_distinct_values(actual_col),
            1 - F.try_divide(mse, F.var_pop(actual_col)),
        ).alias("r2"),
        (100 * F.avg(F.abs(F.try_divide(error, actual_col)))).alias("mape_pct"),
    ]


def compute_binary_metrics(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_samples``, ``positives``, exact ``roc_auc``, ``mae`` and ``accuracy`` per group.

    ROC AUC is the fraction of positive-negative pairs that the scores rank correctly, with ties counting as
    half. To avoid generating the pairs, labels are counted per score and a distributed running total gives
    the number of negatives below each score.
    """
    is_positive = F.col(label_col) == 1
    counts = df.groupBy(*group_cols, score_col).agg(
        F.count_if(is_positive).alias("hits"), F.count_if(~is_positive).alias("misses")
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    score = F.col(score_col)
    cumulative_counts = with_running_total(
        counts, "misses_so_far", negatives, [score_col], group_cols
    )
    n_samples = F.sum(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_counts.groupBy(*group_cols).agg(
        n_samples.alias("n_samples"),
        F.sum(positives).alias("positives"),
        F.try_divide(
            F.sum(positives * (F.col("misses_so_far") - negatives / 2)), n_pairs
        ).alias("roc_auc"),
        (
            F.sum(positives * F.abs(score - 1) + negatives * F.abs(score)) / n_samples
        ).alias("mae"),
        (
            F.sum(F.when(score > DECISION_THRESHOLD, positives).otherwise(negatives))
            / n_samples
        ).alias("accuracy"),
    )
