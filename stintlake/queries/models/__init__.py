"""Queries that train a model, save it, and score every row with the reloaded copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.racing import RACE_KEY, RACE_LAP_KEY, STORE_LAP_KEY
from stintlake.models.common import Boosting
from stintlake.models.pit_urgency import Network, PitUrgencyModel
from stintlake.models.strategy_score import StrategyScoreModel
from stintlake.operators.pit_calls import evaluate_pit_call_timing
from stintlake.operators.splits import TEST, is_split
from stintlake.plans import advising, training
from stintlake.plans.feature_tables import load_strategy_laps
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import (
    materialize,
    generate_output_path,
    create_small_dataframe,
)

# Short training runs use fewer trees and a higher learning rate. The Boosting defaults are for a full run.
QUICK_BOOSTING = Boosting(trees=6, learning_rate=0.3)
MEDIUM_BOOSTING = Boosting(trees=25, learning_rate=0.2)

_TRIAL_SCHEMA = """max_depth bigint, learning_rate double, train_rows bigint, val_rows bigint,
    val_loss double, is_best boolean"""


def _build_holdout(spark: SparkSession, data_dir: str) -> training.Holdout:
    return training.Holdout.of(materialize(load_strategy_laps(Lake(spark, data_dir))))


def _train_model(
    spark: SparkSession, data_dir: str, config: Boosting | Network
) -> training.TrainingResult:
    return training.train_strategy_model(
        _build_holdout(spark, data_dir), generate_output_path(spark, "models"), config
    )


def _train_and_score_task(
    spark: SparkSession,
    data_dir: str,
    task_name: str,
    *key_columns: str,
    **hyperparams: float,
) -> DataFrame:
    result = training.train_lake_task(
        spark, data_dir, generate_output_path(spark, "models"), task_name, **hyperparams
    )
    return result.scored.select(*key_columns, "split", "label", "prediction")


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline and return each strategy model's metrics on the latest season."""
    output_dir = generate_output_path(spark, "training")
    return training.run_training(
        spark,
        data_dir,
        output_dir,
        min_races=1,
        boosting=QUICK_BOOSTING,
        from_lake=False,
    )


def lake_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline on the lake's race state and return both strategy models' per-lap labels and predictions."""
    output_dir = generate_output_path(spark, "training")
    training.run_training(
        spark, data_dir, output_dir, boosting=QUICK_BOOSTING, from_lake=True
    )

    def read_scores(model_cls: type[StrategyScoreModel | PitUrgencyModel]) -> DataFrame:
        scored = spark.read.parquet(
            f"{training.get_latest_model(spark, output_dir, model_cls.name)['folder']}/scores"
        )
        score_columns = F.col(model_cls.label).cast("double").alias("label"), F.col(
            model_cls.prediction
        ).alias("prediction")
        return scored.select(
            F.lit(model_cls.name).alias("model_name"),
            *STORE_LAP_KEY,
            "split",
            *score_columns,
        )

    return read_scores(StrategyScoreModel).union(read_scores(PitUrgencyModel))


def bias_weighted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lap's strategy score with and without upweighting older eras and wet-tyre laps."""
    output_dir = generate_output_path(spark, "models")
    return training.train_with_bias_weights(
        _build_holdout(spark, data_dir), output_dir, MEDIUM_BOOSTING
    ).scored


def strategy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual strategy score and the ensemble's prediction for each labelled lap."""
    return _train_model(spark, data_dir, QUICK_BOOSTING).scored


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances for each member of the strategy model ensemble."""
    holdout = training.Holdout.of(load_strategy_laps(Lake(spark, data_dir)))
    return StrategyScoreModel.fit(
        holdout.training_laps, holdout.circuit_codes, QUICK_BOOSTING
    ).importances()


def pit_urgency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pit stop probability and whether to recommend a stop for each lap with ten preceding laps."""
    return _train_model(spark, data_dir, Network()).scored


def pit_timing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actual stops a newly trained pit model predicts within two laps, per driver and race in the holdout year."""
    return evaluate_pit_call_timing(
        pit_urgency_model(spark, data_dir).filter(is_split(TEST))
    )


def model_pit_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action per lap with a newly trained pit model, using the fixed rule until ten laps of history exist."""
    return advising.recommend_lap_actions(
        load_strategy_laps(Lake(spark, data_dir)), pit_urgency_model(spark, data_dir)
    )


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation loss for each depth and learning rate tried, flagging the best trial."""
    output_dir = generate_output_path(spark, "models")
    trials = training.select_model(_build_holdout(spark, data_dir), output_dir)
    return create_small_dataframe(spark, trials, _TRIAL_SCHEMA)


def tire_degradation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lap-to-lap time change from tyre age, compound, fuel and driving features."""
    return _train_and_score_task(
        spark, data_dir, "tire_degradation", *RACE_LAP_KEY, trees=40
    )


def fuel_consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fuel used per lap. The label is derived from throttle, so a good fit only shows that training works."""
    return _train_and_score_task(spark, data_dir, "fuel_consumption", *RACE_LAP_KEY)


def driving_style_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lap's driving style. The label is derived from throttle, so a good fit only shows that training works."""
    return _train_and_score_task(spark, data_dir, "driving_style", *RACE_LAP_KEY)


def pit_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of laps until a driver's next stop from tyres, pace trend and race progress."""
    return _train_and_score_task(spark, data_dir, "pit_window", *RACE_LAP_KEY)


def overtake_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a driver gains a position on the next lap."""
    return _train_and_score_task(spark, data_dir, "overtake", *RACE_LAP_KEY)


def safety_car_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the positions gained over the next five laps, including the effect of a stop under the safety car."""
    return _train_and_score_task(spark, data_dir, "safety_car", *RACE_LAP_KEY)


def race_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict finishing positions from grid slot, driver, team, circuit and recent form."""
    return _train_and_score_task(
        spark,
        data_dir,
        "race_outcome",
        *RACE_KEY,
        "driver_id",
        "constructor_id",
        "circuit_id",
        "grid",
    )


def brake_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict front brake bias for each lap with a logged outcome, using a linear model of tyres, fuel and track."""
    return _train_and_score_task(spark, data_dir, "brake_bias", *STORE_LAP_KEY)


def brake_setting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the front brake bias drivers actually ran, using a linear model of tyres, fuel, track and their usual setting."""
    return _train_and_score_task(spark, data_dir, "brake_setting", *STORE_LAP_KEY)
