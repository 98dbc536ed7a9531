"""Queries on session laps and telemetry, including the feature tables for the ML tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlake.functions.racing import RACE_LAP_KEY, SESSION_LAP_KEY
from stintlake.operators import behaviour, conditions, lap_training, telemetry
from stintlake.operators.conform import replace_nan_with_null
from stintlake.operators.encoding import fit_label_codes
from stintlake.plans import feature_tables
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import generate_output_path

_POSITION_COLUMNS = ("cum_time_ms", "position", "position_change", "overtake_success")
_RIVAL_COLUMNS = ("gap_ahead", "tyre_delta", "speed_delta")


def _read_laps_and_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, data_dir)
    return lake.read("session_laps"), lake.read("telemetry_all")


def _build_race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lap_training.with_race_features(clean_laps(spark, data_dir))


def telemetry_lap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate throttle, brake, speed and wing statistics per lap."""
    return feature_tables.build_lap_summaries(
        spark, data_dir, generate_output_path(spark, "summaries")
    )


def telemetry_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throttle and speed per timestamp, interpolating dropouts shorter than one second."""
    return telemetry.interpolate_dropouts(Lake(spark, data_dir).read("telemetry_all"))


def era_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each sample's throttle and brake within its era and map its tyre compound to the modern name."""
    session_laps, samples = _read_laps_and_samples(spark, data_dir)
    return telemetry.harmonize_eras(samples, session_laps)


def stint_tyre_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lap's tyre age within its stint and compare it with the recorded tyre life."""
    return lap_training.compute_stint_ages(Lake(spark, data_dir).read("session_laps"))


def laps_with_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the uncleaned laps from all sessions to their telemetry summaries."""
    session_laps, samples = _read_laps_and_samples(spark, data_dir)
    return lap_training.join_telemetry_summaries(
        replace_nan_with_null(session_laps), telemetry.lap_summaries(samples)
    )


def one_hot_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session laps with indicators for the standard compounds and a sparse one-hot encoding of all observed ones."""
    laps = (
        Lake(spark, data_dir).read("session_laps").select(*SESSION_LAP_KEY, "compound")
    )
    return lap_training.with_compound_encoding(laps)


def clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid race laps with their telemetry summaries and compound indicators."""
    return lap_training.build_valid_laps(*_read_laps_and_samples(spark, data_dir))


def positions_and_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running position, overtakes and deltas to the previous car in driver code order for each valid lap."""
    return _build_race_features(spark, data_dir).select(
        *RACE_LAP_KEY, *_POSITION_COLUMNS, *_RIVAL_COLUMNS
    )


def track_order_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``positions_and_overtakes``, but rank over all race laps and compare with the nearest car ahead."""
    track_order = lap_training.compute_track_order(
        Lake(spark, data_dir).read("session_laps")
    )
    laps = lap_training.with_race_features(clean_laps(spark, data_dir), track_order)
    return laps.select(*RACE_LAP_KEY, *_POSITION_COLUMNS, *_RIVAL_COLUMNS)


def safety_car_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag safety car laps and the pit stops made on them, with the positions gained five laps later."""
    laps = _build_race_features(spark, data_dir)
    return laps.select(
        *RACE_LAP_KEY, "is_sc_lap", "sc_position_change", "pitted_under_sc"
    )


def safety_car_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-race and per-lap safety car probability for each circuit."""
    return conditions.compute_safety_car_rates(_build_race_features(spark, data_dir))


def driving_style_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid lap as gentle, balanced or aggressive using exact quantiles of mean throttle."""
    return lap_training.classify_driving_styles(
        *_read_laps_and_samples(spark, data_dir)
    )


def approx_style_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``driving_style_bands``, but use approximate quantiles to avoid a sort."""
    return lap_training.classify_driving_styles(
        *_read_laps_and_samples(spark, data_dir), rank_error=0.0002
    )


def task_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-lap training features for the tyre, fuel, brake and style models."""
    return lap_training.build_task_features(*_read_laps_and_samples(spark, data_dir))


def driver_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each driver's aggression, consistency, response to pressure and tyre management."""
    return feature_tables.build_driver_profiles(
        spark, data_dir, generate_output_path(spark, "profiles")
    )


def driver_profile_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate driver profiles from the training seasons against the same drivers in later seasons."""
    return behaviour.validate_profiles(*_read_laps_and_samples(spark, data_dir))


def weather_impact_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each circuit's slowdown relative to its dry median, by rainfall and track temperature bucket."""
    return conditions.compute_weather_factors(
        Lake(spark, data_dir).read("session_laps")
    )


def lap_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lap feature table with the features and targets for the six lap-level tasks."""
    return feature_tables.build_lap_table(
        spark, data_dir, generate_output_path(spark, "laps")
    )


def result_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result feature table: encoded results with each driver's and constructor's recent form."""
    return feature_tables.build_result_table(
        spark, data_dir, generate_output_path(spark, "results")
    )


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feature tables and return a manifest of the seven ML tasks."""
    return feature_tables.preprocess(
        spark, data_dir, generate_output_path(spark, "preprocess")
    )
