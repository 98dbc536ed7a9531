"""Queries that prepare the training store's laps for the strategy models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlake.functions.racing import STORE_LAP_KEY
from stintlake.operators import splits, strategy_features
from stintlake.operators.bias import SliceRules
from stintlake.plans import feature_tables
from stintlake.plans.training import Holdout, standardize
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import generate_output_path


def _load_strategy_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_tables.load_strategy_laps(Lake(spark, data_dir))


def _load_laps_with_circuit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    circuit_types = lake.read("races").select(
        "race_id", SliceRules().circuit_type("circuit_id").alias("circuit_type")
    )
    return (
        lake.read("lap_features").select(*STORE_LAP_KEY).join(circuit_types, "race_id")
    )


def lap_race_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training store's laps to their race's year, circuit and name."""
    lake = Lake(spark, data_dir)
    return strategy_features.join_laps_with_races(
        lake.read("lap_features"), lake.read("races")
    )


def lake_lap_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's race state as training input, with the columns of ``lap_race_extract`` but string ids."""
    return feature_tables.load_state_laps(Lake(spark, data_dir))


def strategy_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a version of the strategy feature set and return its laps with deltas and indicators."""
    manifest = feature_tables.build_strategy_features(
        spark, data_dir, generate_output_path(spark, "features")
    )
    return spark.read.parquet(manifest["tables"]["laps"]["path"])


def degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average lap-to-lap time change by compound and tyre age."""
    return strategy_features.wear_curves(_load_strategy_laps(spark, data_dir))


def undercut_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positions gained or lost two laps after each pit stop."""
    return strategy_features.undercuts(lap_race_extract(spark, data_dir))


def balanced_shard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the laps in four balanced, chronological shards and return each race's shard assignment."""
    return feature_tables.export_shards(
        spark, data_dir, generate_output_path(spark, "shards")
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lap to a split by season and flag the latest year as the holdout."""
    laps = lap_race_extract(spark, data_dir)
    is_holdout = (laps["year"] == splits.get_latest_year(laps)).alias("is_holdout")
    return laps.select(
        *STORE_LAP_KEY, "year", splits.season_split("year").alias("split"), is_holdout
    )


def training_split_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each season-based split is sufficiently complete and only contains races within its date range."""
    lake = Lake(spark, data_dir)
    return splits.check_season_splits(lake.read("lap_features"), lake.read("races"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seeded, hash-based 70/10/20 split that is stable per lap and uses the same ratios for every circuit type."""
    return _load_laps_with_circuit_type(spark, data_dir).withColumn(
        "split", splits.hashed_split(STORE_LAP_KEY)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seeded 70/10/20 split stratified by circuit type, with proportions exact to within one lap."""
    return splits.with_stratified_split(
        _load_laps_with_circuit_type(spark, data_dir), STORE_LAP_KEY, "circuit_type"
    )


def bias_mitigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps from 1996 onwards, upweighting older eras and oversampling wet-tyre laps."""
    laps = splits.rebalance(lap_race_extract(spark, data_dir))
    return laps.select(
        *STORE_LAP_KEY,
        "copy_no",
        "year",
        "tire_compound",
        "lap_time_ms",
        "sample_weight",
    )


def strategy_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strategy model's fourteen features and label, holding out the latest year."""
    holdout = Holdout.of(_load_strategy_laps(spark, data_dir))
    feature_columns = (
        name for name in strategy_features.SCORE_FEATURES if name not in STORE_LAP_KEY
    )
    inputs = strategy_features.build_score_model_inputs(
        holdout.laps, holdout.circuit_codes
    )
    return inputs.select(*STORE_LAP_KEY, "split", *feature_columns, "strategy_score")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the pit model's twelve features using statistics from the training years only."""
    return standardize(
        Holdout.of(_load_strategy_laps(spark, data_dir)),
        generate_output_path(spark, "scaling"),
    )


def lap_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap that has ten preceding laps, with those laps as its history and its pit stop label."""
    holdout = Holdout.of(_load_strategy_laps(spark, data_dir))
    sequences = strategy_features.with_circuit_code(
        strategy_features.with_lap_history(holdout.laps), holdout.circuit_codes
    )
    return sequences.select(
        *STORE_LAP_KEY, "history", "circuit_id_enc", "year", "pit_label"
    )
