"""Strategy score model: an ensemble of gradient-boosted tree regressors trained on different samples of the laps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.columns import total
from stintlake.models import layout
from stintlake.models.common import (
    Boosting,
    TargetType,
    read_model_card,
    prepare_training_vectors,
    with_feature_vector,
    write_model_card,
)
from stintlake.operators.strategy_features import (
    SCORE_FEATURES,
    build_score_model_inputs,
)
from stintlake.session import map_concurrently
from stintlake.sources.workspace import create_small_dataframe

MAX_TRIALS = 20
MAX_CONCURRENT_TRIALS = 5
ENSEMBLE_WEIGHTS = (0.5, 0.5)


def _build_labelled_vectors(
    laps: DataFrame, circuit_codes: DataFrame, *passthrough_cols: str
) -> DataFrame:
    inputs = build_score_model_inputs(laps, circuit_codes)
    return prepare_training_vectors(
        inputs,
        SCORE_FEATURES,
        StrategyScoreModel.label,
        StrategyScoreModel.name,
        *passthrough_cols,
    )


def _fit_regressors(
    vectors: DataFrame, settings: Sequence[Boosting], **columns: str
) -> list[GBTRegressionModel]:
    estimators = [config.regressor().setParams(**columns) for config in settings]
    parallelism = min(layout.max_concurrent_fits(vectors), MAX_CONCURRENT_TRIALS)
    return map_concurrently(
        vectors.sparkSession,
        lambda estimator: estimator.fit(vectors),
        estimators,
        parallelism,
    )


def _with_predictions(
    vectors: DataFrame, members: Sequence[GBTRegressionModel]
) -> tuple[DataFrame, list[str]]:
    """Add one prediction column per member in a single pass, and return the DataFrame and the new column names."""
    prediction_cols = [f"prediction_{i}" for i in range(len(members))]
    for name, member in zip(prediction_cols, members):
        vectors = member.transform(vectors, {member.predictionCol: name})
    return vectors, prediction_cols


@dataclass(frozen=True)
class StrategyScoreModel:
    """Fitted ensemble members with their weights and the circuit codes used to train them."""

    members: list[GBTRegressionModel]
    weights: list[float]
    circuit_codes: DataFrame
    settings: Boosting

    name = "strategy_model"
    target = TargetType.NUMBER
    label = "strategy_score"
    prediction = "strategy_score_pred"
    outputs = (label, prediction)

    @classmethod
    def fit(
        cls,
        laps: DataFrame,
        circuit_codes: DataFrame,
        settings: Boosting = Boosting(),
        weights: Sequence[float] = ENSEMBLE_WEIGHTS,
        lap_weight: str | None = None,
    ) -> StrategyScoreModel:
        """Fit one ensemble member per weight on the labelled ``laps``. Members differ only in their seed.

        ``lap_weight`` is the name of an optional sample weight column.
        """
        member_configs = [
            replace(settings, seed=settings.seed + i * settings.trees)
            for i in range(len(weights))
        ]
        columns = {"weightCol": lap_weight} if lap_weight else {}
        members = _fit_regressors(
            _build_labelled_vectors(laps, circuit_codes, *columns.values()),
            member_configs,
            **columns,
        )
        return cls(members, list(weights), circuit_codes, settings)

    def score(self, laps: DataFrame) -> DataFrame:
        """Add ``strategy_score_pred`` to every lap, along with the features and, where known, the label."""
        vectors = with_feature_vector(
            build_score_model_inputs(laps, self.circuit_codes), SCORE_FEATURES
        )
        scored_df, prediction_cols = _with_predictions(vectors, self.members)
        weighted_avg = total(
            weight * F.col(name) for weight, name in zip(self.weights, prediction_cols)
        ) / sum(self.weights)
        return scored_df.withColumn(self.prediction, weighted_avg).drop(
            "features", *prediction_cols
        )

    def importances(self) -> DataFrame:
        """Return feature importances (share of error reduction), ranked within each ensemble member."""
        rows = []
        for model_no, member in enumerate(self.members, 1):
            importances = zip(
                SCORE_FEATURES, member.featureImportances.toArray().tolist()
            )
            rows += [
                {
                    "model_no": model_no,
                    "feature": feature,
                    "importance": importance,
                    "importance_rank": rank,
                }
                for rank, (feature, importance) in enumerate(
                    sorted(importances, key=lambda pair: (-pair[1], pair[0])), 1
                )
            ]
        schema = (
            "model_no bigint, feature string, importance double, importance_rank bigint"
        )
        return create_small_dataframe(self.circuit_codes.sparkSession, rows, schema)

    def save(self, path: str, **metadata: object) -> None:
        """Save the model to a new directory, adding any ``metadata`` to its model card."""
        spark = self.circuit_codes.sparkSession
        writers = {
            f"member-{model_no}": member.save
            for model_no, member in enumerate(self.members, 1)
        }
        writers["circuit_codes"] = self.circuit_codes.write.parquet
        map_concurrently(
            spark, lambda artifact: writers[artifact](f"{path}/{artifact}"), writers
        )
        card = {
            "name": self.name,
            "features": SCORE_FEATURES,
            "weights": self.weights,
            **metadata,
        }
        write_model_card(spark, path, {**card, "settings": asdict(self.settings)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StrategyScoreModel:
        """Load a saved model."""
        card = read_model_card(spark, path)
        member_paths = [
            f"{path}/member-{model_no}"
            for model_no in range(1, len(card["weights"]) + 1)
        ]
        members = map_concurrently(spark, GBTRegressionModel.load, member_paths)
        circuit_codes = spark.read.parquet(f"{path}/circuit_codes")
        return cls(
            members, card["weights"], circuit_codes, Boosting(**card["settings"])
        )


@dataclass(frozen=True)
class Trial:
    """One grid search parameter combination with its fitted model and validation loss."""

    choice: dict[str, object]
    model: StrategyScoreModel
    train_rows: int
    val_rows: int
    val_loss: float


def run_grid_search(
    training_laps: DataFrame,
    validation_laps: DataFrame,
    circuit_codes: DataFrame,
    param_grid: Mapping[str, Sequence[object]],
    settings: Boosting = Boosting(),
) -> list[Trial]:
    """Fit one regressor per combination in ``param_grid``, whose keys are fields of :class:`Boosting`.

    Each fit uses early stopping on validation loss, so a low learning rate gets the trees it needs.
    Trials are returned best first, sorted by validation MAE with ties broken by the smaller parameter values.
    """
    param_sets = (
        [dict(zip(param_grid, values)) for values in product(*param_grid.values())]
        if param_grid
        else []
    )
    if not 0 < len(param_sets) <= MAX_TRIALS:
        raise ValueError(
            f"A search takes 1 to {MAX_TRIALS} trials, not {len(param_sets)}"
        )
    holdout_df = validation_laps.withColumn("held_out", F.lit(True))
    laps = training_laps.withColumn("held_out", F.lit(False)).unionByName(holdout_df)
    vectors = _build_labelled_vectors(laps, circuit_codes, "held_out")
    train_rows, val_rows = vectors.agg(
        F.count_if(~F.col("held_out")), F.count_if("held_out")
    ).first()
    if not train_rows or not val_rows:
        raise ValueError(
            "A search needs labelled laps both to train on and to compare the trials on"
        )
    trial_configs = [replace(settings, **params) for params in param_sets]
    members = _fit_regressors(vectors, trial_configs, validationIndicatorCol="held_out")
    scored_df, prediction_cols = _with_predictions(vectors.filter("held_out"), members)
    losses = scored_df.agg(
        *(F.avg(F.abs(F.col(name) - F.col("label"))) for name in prediction_cols)
    ).first()
    fitted_configs = [
        replace(config, trees=member.getNumTrees)
        for config, member in zip(trial_configs, members)
    ]
    trials = [
        Trial(
            params,
            StrategyScoreModel([member], [1.0], circuit_codes, config),
            train_rows,
            val_rows,
            loss,
        )
        for params, config, member, loss in zip(
            param_sets, fitted_configs, members, losses
        )
    ]
    return sorted(trials, key=lambda trial: (trial.val_loss, *trial.choice.values()))
