"""Run batch inference on the training store's laps with the published pit model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlake.functions.columns import null
from stintlake.functions.racing import STORE_LAP_KEY
from stintlake.models.pit_urgency import PitUrgencyModel
from stintlake.operators.advice import advice_columns
from stintlake.plans.feature_tables import load_strategy_laps
from stintlake.plans.training import get_latest_model
from stintlake.sources.lake import Lake
from stintlake.sources.tables import Table


def recommend_lap_actions(laps_df: DataFrame, scores_df: DataFrame | None) -> DataFrame:
    """Return advice for every lap based on its pit score, falling back to the fixed rule for unscored laps."""
    score_column = PitUrgencyModel.prediction
    if scores_df is None:
        scored_df = laps_df.withColumn(score_column, null("double"))
    else:
        scored_df = laps_df.join(
            scores_df.select(*STORE_LAP_KEY, score_column), list(STORE_LAP_KEY), "left"
        )
    return scored_df.select(*STORE_LAP_KEY, score_column, *advice_columns(score_column))


def advise(spark: SparkSession, lake_folder: str, output_folder: str) -> DataFrame:
    """Write pit advice for every lap, using the latest model published in the output folder.

    Falls back to the fixed rule for a driver's first ten laps, and for all laps if no model has been published.
    """
    laps_df = load_strategy_laps(Lake(spark, lake_folder))
    model_metadata = get_latest_model(spark, output_folder, PitUrgencyModel.name)
    scores_df = (
        PitUrgencyModel.load(spark, model_metadata["folder"]).score(laps_df)
        if model_metadata
        else None
    )
    return Table(spark, f"{output_folder}/lap_advice").overwrite(
        recommend_lap_actions(laps_df, scores_df)
    )
