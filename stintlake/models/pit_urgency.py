"""Pit urgency model: predicts the probability of a stop on the current lap from the driver's last ten laps."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.columns import indicator
from stintlake.models.common import TargetType, read_model_card, write_model_card
from stintlake.operators.encoding import Scaler
from stintlake.operators.splits import SEED
from stintlake.operators.strategy_features import (
    SEQUENCE_FEATURES,
    SEQUENCE_LENGTH,
    STATIC_FEATURES,
    with_circuit_code,
    with_lap_history,
)

SCALED_FEATURES = (*SEQUENCE_FEATURES, *STATIC_FEATURES)
# The effect of tyre age depends on the compound, which a linear model can only learn from interaction terms.
CROSSED_FEATURES = tuple(
    ("tire_age_laps", name)
    for name in SEQUENCE_FEATURES
    if name.startswith("compound_")
)
INPUT_COUNT = (
    SEQUENCE_LENGTH * len(SEQUENCE_FEATURES)
    + len(STATIC_FEATURES)
    + len(CROSSED_FEATURES)
)
RECOMMENDATION_THRESHOLD = 0.7


@dataclass(frozen=True)
class Network:
    """Classifier hyperparameters. Uses a multilayer perceptron if ``hidden_layers`` is set, else logistic regression."""

    hidden_layers: tuple[int, ...] = ()
    iterations: int = 100
    tolerance: float = 1e-4
    shrinkage: float = 0.01
    seed: int = SEED

    def classifier(self) -> LogisticRegression | MultilayerPerceptronClassifier:
        """Build an estimator with these settings."""
        stopping_params = {"maxIter": self.iterations, "tol": self.tolerance}
        if not self.hidden_layers:
            return LogisticRegression(
                regParam=self.shrinkage,
                family="binomial",
                weightCol="weight",
                **stopping_params,
            )
        return MultilayerPerceptronClassifier(
            layers=[INPUT_COUNT, *self.hidden_layers, 2],
            seed=self.seed,
            **stopping_params,
        )


def fit_scaler(training_laps: DataFrame, circuit_codes: DataFrame) -> Scaler:
    """Compute the means and standard deviations of the model's twelve input features."""
    return Scaler.fit(with_circuit_code(training_laps, circuit_codes), SCALED_FEATURES)


def _build_sequence_vectors(
    laps: DataFrame, circuit_codes: DataFrame, scaler: Scaler
) -> DataFrame:
    """Assemble the scaled lap history and static features into one vector, dropping laps without a full history.

    The :data:`CROSSED_FEATURES` of the last lap in the history are appended to the vector.
    """
    encoded_df = with_circuit_code(laps, circuit_codes)
    z_scores = scaler.scores(encoded_df)
    sequences = with_lap_history(
        encoded_df.withColumns(z_scores), [f"z_{name}" for name in SEQUENCE_FEATURES]
    )
    last_lap = {
        name: F.col("history")[SEQUENCE_LENGTH - 1][i]
        for i, name in enumerate(SEQUENCE_FEATURES)
    }
    interactions = (
        last_lap[left] * last_lap[right] for left, right in CROSSED_FEATURES
    )
    inputs = F.concat(
        F.flatten("history"),
        F.array(*(f"z_{name}" for name in STATIC_FEATURES), *interactions),
    )
    return sequences.withColumn("features", array_to_vector(inputs)).drop(
        "history", *z_scores
    )


@dataclass(frozen=True)
class PitUrgencyModel:
    """A fitted classifier with the scaler and circuit codes used to train it."""

    classifier: LogisticRegressionModel | MultilayerPerceptronClassificationModel
    scaler: Scaler
    circuit_codes: DataFrame
    settings: Network

    name = "pit_urgency_model"
    target = TargetType.PROBABILITY
    label = "pit_label"
    prediction = "pit_urgency"
    outputs = (label, prediction, "recommend_pit")

    @classmethod
    def fit(
        cls, laps: DataFrame, circuit_codes: DataFrame, settings: Network = Network()
    ) -> PitUrgencyModel:
        """Fit the scaler and the classifier. Raises ``ValueError`` if no driver has enough laps for a sequence.

        Pit stops are rare, so they are upweighted to balance the classes. Otherwise almost no lap
        would reach the recommendation threshold.
        """
        is_pit_lap = F.col(cls.label) == 1
        positives, negatives = (
            with_lap_history(laps)
            .agg(F.count_if(is_pit_lap), F.count_if(~is_pit_lap))
            .first()
        )
        if not positives + negatives:
            raise ValueError(f"There is nothing to train {cls.name} on")
        scaler = fit_scaler(laps, circuit_codes)
        weight = (
            F.when(is_pit_lap, max(round(negatives / max(positives, 1)), 1))
            .otherwise(1)
            .alias("weight")
        )
        train_df = _build_sequence_vectors(laps, circuit_codes, scaler).select(
            "features", indicator(is_pit_lap).alias("label"), weight
        )
        if settings.hidden_layers:
            # The multilayer perceptron does not support sample weights, so oversample instead.
            train_df = train_df.withColumn(
                "weight", F.explode(F.array_repeat(F.lit(1), F.col("weight")))
            )
        return cls(settings.classifier().fit(train_df), scaler, circuit_codes, settings)

    def score(self, laps: DataFrame) -> DataFrame:
        """Return the laps that have a full history, with ``pit_label``, ``pit_urgency`` and ``recommend_pit``."""
        scored_df = self.classifier.transform(
            _build_sequence_vectors(laps, self.circuit_codes, self.scaler)
        )
        urgency_df = scored_df.select(
            *laps.columns,
            self.label,
            vector_to_array("probability")[1].alias(self.prediction),
        )
        return urgency_df.withColumn(
            "recommend_pit",
            indicator(F.col(self.prediction) > RECOMMENDATION_THRESHOLD),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.classifier.save(f"{path}/classifier")
        self.circuit_codes.write.parquet(f"{path}/circuit_codes")
        card = {
            "name": self.name,
            "features": SCALED_FEATURES,
            "scaling": asdict(self.scaler),
        }
        write_model_card(
            self.circuit_codes.sparkSession,
            path,
            {**card, "settings": asdict(self.settings)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PitUrgencyModel:
        """Load a saved model."""
        card = read_model_card(spark, path)
        settings = Network(
            **{
                **card["settings"],
                "hidden_layers": tuple(card["settings"]["hidden_layers"]),
            }
        )
        model_class = (
            MultilayerPerceptronClassificationModel
            if settings.hidden_layers
            else LogisticRegressionModel
        )
        circuit_codes = spark.read.parquet(f"{path}/circuit_codes")
        return cls(
            model_class.load(f"{path}/classifier"),
            Scaler(**card["scaling"]),
            circuit_codes,
            settings,
        )
