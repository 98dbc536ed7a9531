"""Pit advice: rule-based pit windows from race state, and recommendations from a model's pit scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.numbers import finite, integer_divide
from stintlake.functions.racing import RACE_KEY, race_id
from stintlake.operators.race_state import driver_race
from stintlake.operators.strategy_costs import CostModel

# Returned for drivers with no lap data.
DEFAULT_WINDOW = {"window_start": 25, "window_end": 35, "recommended_compound": "HARD"}

PIT_MODEL = "pit_urgency"
PIT_THRESHOLD = 0.5
PIT_WINDOW_LAPS = 5

# Fallbacks for a missing score, and defaults for the settings that no model predicts yet.
FALLBACK_WINDOW = (30, 35)
FALLBACK_CONFIDENCE = 0.87
DEFAULT_DRIVING_MODE = "BALANCED"
DEFAULT_BRAKE_BIAS = 52.5


def with_pit_windows(
    race_state: DataFrame, cost_model: CostModel = CostModel()
) -> DataFrame:
    """Add the pit window and next compound as of each lap; ``is_latest`` flags each driver's last lap.

    The window spans 85% to 110% of the remaining tyre life. It ends at least five laps before the finish,
    unless that would make it less than three laps wide, so late in a race it can extend past the final lap.
    """
    lap = F.col("lap_number")
    last_lap = F.col("race_laps")
    compound = F.upper("tire_compound")
    remaining_life = F.greatest(
        cost_model.tyre(compound, "ideal_laps") - F.col("tire_age_laps"), F.lit(0)
    )
    start_lap = lap + F.greatest(integer_divide(remaining_life * 85, 100), F.lit(1))
    end_lap = F.least(last_lap - 5, lap + integer_divide(remaining_life * 110, 100))
    remaining_laps = last_lap - lap
    has_stopped = F.col("pit_stops_count") > 0
    next_compound = (
        F.when(
            ~has_stopped & (remaining_laps > 30),
            F.when(compound == "SOFT", "MEDIUM").otherwise("HARD"),
        )
        .when(remaining_laps <= 15, "SOFT")
        .when(has_stopped, "HARD")
        .otherwise("MEDIUM")
    )
    last_lap_cols = {
        "is_latest": lap == F.max(lap).over(driver_race()),
        "race_laps": F.max(lap).over(Window.partitionBy(*RACE_KEY)),
    }
    advice_cols = {
        "window_start": start_lap,
        "window_end": F.greatest(end_lap, start_lap + 2),
        "recommended_compound": next_compound,
    }
    return (
        race_state.withColumns(last_lap_cols).withColumns(advice_cols).drop("race_laps")
    )


def resolve_window_requests(
    requests: DataFrame, pit_windows: DataFrame, as_of_lap: int | None = None
) -> DataFrame:
    """Return the latest pit window for each distinct ``season``, ``round`` and ``driver_id`` in ``requests``.

    Laps after ``as_of_lap`` are ignored. A driver with no laps gets the default window and a null ``as_of_lap``.
    """
    join_keys = [*RACE_KEY, "driver_id"]
    as_of_df = (
        pit_windows
        if as_of_lap is None
        else pit_windows.filter(F.col("lap_number") <= as_of_lap)
    )
    latest_df = as_of_df.groupBy(*join_keys).agg(
        F.max(F.struct("lap_number", *DEFAULT_WINDOW)).alias("latest")
    )
    return (
        requests.select(*join_keys)
        .distinct()
        .join(latest_df, join_keys, "left")
        .select(
            race_id().alias("race_id"),
            "driver_id",
            F.col("latest.lap_number").alias("as_of_lap"),
            *(
                F.coalesce(F.col("latest")[name], F.lit(value)).alias(name)
                for name, value in DEFAULT_WINDOW.items()
            ),
        )
    )


def get_pit_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the pit model's logged predictions that have a lap number."""
    return prediction_log.filter(
        (F.col("model_name") == PIT_MODEL) & F.col("lap_number").isNotNull()
    )


def advice_columns(score_col: str = "predicted") -> list[Column]:
    """Build advice columns from ``lap_number``, ``tire_compound`` and a pit score, for batch or streaming use.

    Rows with a missing score fall back to a fixed rule, as indicated by ``model_source``.
    """
    lap = F.col("lap_number")
    probability = finite(score_col)
    is_urgent = probability > PIT_THRESHOLD
    early_without_score = probability.isNull() & (lap < FALLBACK_WINDOW[0])
    pit_soon = F.coalesce(is_urgent, ~early_without_score)
    return [
        F.when(pit_soon, "PIT_SOON").otherwise("CONTINUE").alias("recommended_action"),
        F.when(is_urgent, lap + 1)
        .when(early_without_score, FALLBACK_WINDOW[0])
        .alias("pit_window_start"),
        F.when(is_urgent, lap + PIT_WINDOW_LAPS)
        .when(early_without_score, FALLBACK_WINDOW[1])
        .alias("pit_window_end"),
        F.when(F.col("tire_compound") == "MEDIUM", "HARD")
        .otherwise("SOFT")
        .alias("target_compound"),
        F.lit(DEFAULT_DRIVING_MODE).alias("driving_mode"),
        F.lit(DEFAULT_BRAKE_BIAS).alias("brake_bias"),
        F.coalesce(
            2 * F.abs(probability - PIT_THRESHOLD), F.lit(FALLBACK_CONFIDENCE)
        ).alias("confidence"),
        F.when(probability.isNull(), "rule_based_fallback")
        .otherwise("ml_model")
        .alias("model_source"),
    ]
