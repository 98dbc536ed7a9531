"""Shared model utilities: tree ensemble hyperparameters, feature vectors, model cards and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.columns import indicator
from stintlake.models import layout
from stintlake.operators.metrics import compute_binary_metrics, regression_metric_exprs
from stintlake.operators.splits import SEED
from stintlake.sources import files
from stintlake.sources.workspace import materialize


class TargetType(Enum):
    """The type of value a model predicts, which determines its evaluation metrics."""

    NUMBER = "number"
    CLASS = "class"
    PROBABILITY = "probability"


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a gradient-boosted tree regressor. Each level of each tree takes one pass over the data.

    With a validation set, training stops early at the first tree that improves its loss by less than ``min_gain``.
    """

    trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 128
    min_leaf_rows: int = 5
    min_gain: float = 0.002
    seed: int = SEED

    def regressor(self) -> GBTRegressor:
        """Build a regressor with these settings. Long runs truncate lineage via the shared checkpoint directory."""
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            validationTol=self.min_gain,
            seed=self.seed,
            checkpointInterval=25,
        )


@dataclass(frozen=True)
class RandomForestConfig:
    """Hyperparameters of a random forest. Its trees share passes over the data, and averaging suits weak features."""

    trees: int = 200
    max_depth: int = 8
    feature_share: float = 0.6
    min_leaf_rows: int = 10
    seed: int = SEED

    def regressor(self) -> RandomForestRegressor:
        """Build a regressor with these settings."""
        return RandomForestRegressor(**self._parameters())

    def classifier(self) -> RandomForestClassifier:
        """Build a classifier with these settings."""
        return RandomForestClassifier(**self._parameters())

    def _parameters(self) -> dict:
        tree_params = {
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
        }
        return {
            **tree_params,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "seed": self.seed,
        }


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the vector column ``features``. Null and NaN inputs are filled with 0."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.fillna(0, list(features))
    )


def require_rows(df: DataFrame, model_name: str) -> None:
    """Raise a clear error on an empty training set, where MLlib would fail with an obscure one."""
    if df.isEmpty():
        raise ValueError(f"There is nothing to train {model_name} on")


def prepare_training_vectors(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    model_name: str,
    *extra_cols: str,
) -> DataFrame:
    """Return ``features``, ``label`` and ``extra_cols`` of the labelled rows, materialized in a deterministic order.

    Tree learners sample rows by position and read them several times. Ordering rows by their values alone makes a fit
    reproducible, independent of rows that were filtered out, and safe to resume after an executor is lost. Large
    datasets are also Z-ordered to co-locate similar rows, which makes each pass cheaper.
    """
    columns = [*features, "label"]
    labelled = df.filter(F.col(label).isNotNull()).withColumn(
        "label", F.col(label).cast("double")
    )
    rebalanced = labelled.select(*columns, *extra_cols).hint("rebalance", *columns)
    train_df = materialize(
        rebalanced.sortWithinPartitions(F.xxhash64(*columns), *columns, *extra_cols)
    )
    require_rows(train_df, model_name)
    if (row_count := train_df.count()) >= layout.LARGE_ROWS:
        train_df = materialize(
            layout.sort_by_z_order(train_df, features, row_count, ties=train_df.columns)
        )
    return with_feature_vector(train_df, features).select(
        "features", "label", *extra_cols
    )


def write_model_card(spark: SparkSession, folder: str, card: dict) -> None:
    """Write a saved model's metadata. The card is written last, so its presence marks the model as complete."""
    files.publish_json(
        spark, f"{folder}/model.json", {**card, "version": folder.rsplit("/", 1)[-1]}
    )


def read_model_card(spark: SparkSession, folder: str) -> dict:
    """Read a saved model's metadata."""
    return files.read_json(spark, f"{folder}/model.json")


def compute_metrics_by_split(
    scored: DataFrame, target: TargetType, prediction: str, label: str
) -> dict[str, dict]:
    """Compute the evaluation metrics appropriate to ``target`` for each ``split`` of the scored rows."""
    if target is TargetType.PROBABILITY:
        metrics = compute_binary_metrics(scored, prediction, label, ["split"])
    elif target is TargetType.CLASS:
        accuracy = F.avg(indicator(F.col(prediction) == F.col(label)))
        metrics = scored.groupBy("split").agg(
            F.count("*").alias("n_samples"), accuracy.alias("accuracy")
        )
    else:
        metrics = scored.groupBy("split").agg(
            *regression_metric_exprs(prediction, label)
        )
    rows = [row.asDict() for row in metrics.collect()]
    return {row.pop("split"): row for row in rows}
