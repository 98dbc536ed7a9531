"""Feature engineering for the two strategy models, based on the training store's laps and races."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stintlake.functions.columns import lookup
from stintlake.functions.numbers import is_finite
from stintlake.functions.racing import (
    DRY_COMPOUNDS,
    FULL_TANK_KG,
    RACE_KEY,
    STORE_LAP_KEY,
    compound_indicators,
    remaining_fuel_fraction,
    short_compound_name,
)
from stintlake.functions.text import strip
from stintlake.functions.times import seconds_to_ms
from stintlake.operators.encoding import fit_label_codes, with_label_code

STORE_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTER", "WET")
LAP_METRIC_COLUMNS = (
    "lap_time_ms",
    "tire_compound",
    "tire_age_laps",
    "gap_to_car_ahead_ms",
    "gap_to_leader_ms",
    "position",
    "pit_stop_flag",
)

# Input features for the strategy score model.
SCORE_FEATURES = (
    "lap_number",
    "year",
    "circuit_id_enc",
    "tire_age_laps",
    "gap_to_car_ahead_ms",
    "gap_to_leader_ms",
    "position",
    "lap_time_delta",
    "gap_delta",
    "compound_soft",
    "compound_medium",
    "compound_hard",
    "compound_inter",
    "compound_wet",
)

# Input features for the pit model: sequence features for each previous lap, static features for the current lap.
SEQUENCE_FEATURES = (
    "lap_time_ms",
    "tire_age_laps",
    "gap_to_car_ahead_ms",
    "gap_to_leader_ms",
    "position",
    "lap_time_delta",
    "compound_soft",
    "compound_medium",
    "compound_hard",
)
STATIC_FEATURES = ("circuit_id_enc", "year", "lap_number")
SEQUENCE_LENGTH = 10

UNDERCUT_HORIZON_LAPS = 2

# Valid range of front brake bias, in percent, and the ordinal encoding of downforce levels.
BRAKE_SHARE_RANGE = (50, 65)
DOWNFORCE_LEVELS = {"low": -1, "medium": 0, "high": 1}


def _driver_lap_window() -> WindowSpec:
    return Window.partitionBy("race_id", "driver_id").orderBy("lap_number")


def join_laps_with_races(lap_features: DataFrame, races: DataFrame) -> DataFrame:
    """Inner join laps to races to add each race's year, circuit and name."""
    race_details = races.select("race_id", "year", "circuit_id", "race_name")
    return lap_features.select(*STORE_LAP_KEY, *LAP_METRIC_COLUMNS).join(
        race_details, "race_id"
    )


def store_laps_from_state(state: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map race state vectors to the columns of :func:`join_laps_with_races` for training, keeping the lake's string IDs."""
    return state.join(
        catalog.select(*RACE_KEY, "circuit_id", "race_name"), list(RACE_KEY), "left"
    ).select(
        *STORE_LAP_KEY,
        F.col("last_lap_time_ms").alias("lap_time_ms"),
        "tire_compound",
        "tire_age_laps",
        seconds_to_ms("gap_to_ahead").alias("gap_to_car_ahead_ms"),
        seconds_to_ms("gap_to_leader").alias("gap_to_leader_ms"),
        "position",
        "pit_stop_flag",
        F.col("season").alias("year"),
        "circuit_id",
        "race_name",
    )


def with_lap_deltas(laps: DataFrame) -> DataFrame:
    """Add the change in lap time and in the gap to the car ahead since the driver's previous row."""
    source_columns = {
        "lap_time_delta": "lap_time_ms",
        "gap_delta": "gap_to_car_ahead_ms",
    }
    return laps.withColumns(
        {
            name: F.col(source) - F.lag(source).over(_driver_lap_window())
            for name, source in source_columns.items()
        }
    )


def build_strategy_laps(laps: DataFrame) -> DataFrame:
    """Add lap deltas and one-hot compound indicators to the output of :func:`join_laps_with_races`."""
    indicators = compound_indicators(
        short_compound_name("tire_compound"), STORE_COMPOUNDS
    )
    return with_lap_deltas(laps).withColumns(indicators)


def wear_curves(laps: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and count of ``lap_time_delta`` by compound and tyre age."""
    has_tyre_data = (
        F.col("tire_compound").isNotNull() & F.col("tire_age_laps").isNotNull()
    )
    return (
        laps.filter(has_tyre_data)
        .groupBy(
            short_compound_name("tire_compound").alias("tire_compound"), "tire_age_laps"
        )
        .agg(
            F.avg("lap_time_delta").alias("deg_mean_ms"),
            F.stddev_samp("lap_time_delta").alias("deg_std_ms"),
            F.count("lap_time_delta").alias("sample_count"),
        )
    )


def undercuts(laps: DataFrame, horizon: int = UNDERCUT_HORIZON_LAPS) -> DataFrame:
    """Return each pit stop with the driver's position ``horizon`` rows later and the positions gained."""
    with_position_after = laps.withColumn(
        "position_after", F.lead("position", horizon).over(_driver_lap_window())
    )
    position_gain = (F.col("position") - F.col("position_after")).alias("position_gain")
    return with_position_after.filter(F.col("pit_stop_flag") == 1).select(
        *STORE_LAP_KEY, "position", "position_after", position_gain
    )


def fit_circuit_codes(training_laps: DataFrame) -> DataFrame:
    """Fit a label encoding for the circuits in the training data."""
    return fit_label_codes(training_laps, ["circuit_id"])


def with_circuit_code(laps: DataFrame, circuit_codes: DataFrame) -> DataFrame:
    """Add ``circuit_id_enc``, which is -1 for circuits not seen in training."""
    return with_label_code(laps, circuit_codes, "circuit_id", "circuit_id_enc")


def build_score_model_inputs(laps: DataFrame, circuit_codes: DataFrame) -> DataFrame:
    """Add the ``strategy_score`` label (lower is better) if missing, encode circuits, then fill null features with 0."""
    label = F.col("position") + F.col("lap_time_delta") / 1000
    labelled = (
        laps
        if "strategy_score" in laps.columns
        else laps.withColumn("strategy_score", label)
    )
    return with_circuit_code(labelled, circuit_codes).fillna(0, list(SCORE_FEATURES))


def with_lap_history(
    laps: DataFrame,
    features: Sequence[str] = SEQUENCE_FEATURES,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Add ``history``, the features of the previous ``sequence_length`` laps, oldest first, dropping laps with fewer.

    Also adds ``pit_label``, whether the driver pitted on the current lap. Nulls are filled with 0.
    """
    feature_vector = F.array(*(F.coalesce(name, F.lit(0)) for name in features))
    history = F.array(
        *(
            F.lag("step", offset).over(_driver_lap_window())
            for offset in range(sequence_length, 0, -1)
        )
    )
    return (
        laps.withColumn("step", feature_vector)
        .withColumns(
            {
                "history": history,
                "earlier_laps": F.row_number().over(_driver_lap_window()) - 1,
            }
        )
        .filter(F.col("earlier_laps") >= sequence_length)
        .withColumn("pit_label", F.coalesce("pit_stop_flag", F.lit(0)))
        .drop("step", "earlier_laps")
    )


def build_brake_bias_examples(
    lap_features: DataFrame, prediction_log: DataFrame
) -> DataFrame:
    """Return one row per lap with a logged actual brake bias, with tyre, fuel load and track features.

    The store has no circuit attributes, so a race's mean lap time and lap count are used as proxies.
    """
    actuals = prediction_log.filter(
        (F.col("model_name") == "brake_bias") & is_finite("actual")
    )
    labels = actuals.groupBy(*STORE_LAP_KEY).agg(F.avg("actual").alias("brake_bias"))
    track_features = lap_features.groupBy("race_id").agg(
        (F.avg("lap_time_ms") / 1000).alias("track_lap_seconds"),
        F.max("lap_number").alias("track_laps"),
    )
    laps = lap_features.select(*STORE_LAP_KEY, "tire_compound", "tire_age_laps")
    return (
        laps.join(labels, list(STORE_LAP_KEY))
        .join(track_features, "race_id")
        .withColumns(compound_indicators(F.upper("tire_compound"), DRY_COMPOUNDS))
        .withColumn(
            "fuel_load_kg",
            FULL_TANK_KG * remaining_fuel_fraction("lap_number", "track_laps"),
        )
    )


def build_brake_setting_examples(
    brake_settings: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per lap with an in-range brake bias and finite ``features``; imputing 0 would bias a linear fit.

    Adds ``downforce`` as an ordinal value. Unknown levels default to medium.
    """
    downforce = lookup(F.lower(strip("downforce_level")), DOWNFORCE_LEVELS, default=0)
    is_valid = F.col("brake_bias_front").between(*BRAKE_SHARE_RANGE) & F.forall(
        F.array(*features), is_finite
    )
    return (
        brake_settings.withColumn("downforce", downforce)
        .filter(is_valid)
        .dropDuplicates(list(STORE_LAP_KEY))
    )
