"""State, action, reward and next-state records for offline reinforcement learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.functions.columns import indicator
from stintlake.functions.racing import RACE_KEY, race_id
from stintlake.functions.text import null_to_empty
from stintlake.operators.race_state import SECTOR_TIME_COLUMNS, driver_lap_window

# Thresholds on lap time / driver's best lap time: below PUSH_RATIO is a push lap, above SAVE_RATIO is a saving lap.
PUSH_RATIO = 1.005
SAVE_RATIO = 1.02

_DYNAMIC_STATE_COLUMNS = (
    "position",
    "gap_to_leader",
    "gap_to_ahead",
    "tire_age_laps",
    "pit_stops_count",
    "fuel_remaining_kg",
    "last_lap_time_ms",
)


def driving_mode(lap_ms: Column, best_ms: Column) -> Column:
    """Classify a lap as PUSH, BALANCED or SAVE by its ratio to the best; BALANCED unless both times are positive."""
    ratio = F.when((lap_ms > 0) & (best_ms > 0), lap_ms / best_ms)
    return (
        F.when(ratio < PUSH_RATIO, "PUSH")
        .when(ratio > SAVE_RATIO, "SAVE")
        .otherwise("BALANCED")
    )


def transitions(state_df: DataFrame) -> DataFrame:
    """Pair each state vector with the driver's next state. The reward is the number of positions gained."""
    next_state_columns = {
        f"next_{name}": F.lead(name).over(driver_lap_window())
        for name in (*_DYNAMIC_STATE_COLUMNS, "tire_compound", "lap_number")
    }
    paired_df = state_df.withColumn(
        "tire_compound", null_to_empty("tire_compound")
    ).withColumns(next_state_columns)
    is_pit_stop = F.col("next_pit_stops_count") > F.col("pit_stops_count")
    return paired_df.filter(F.col("next_lap_number").isNotNull()).select(
        *RACE_KEY,
        *("race_id", "driver_id", "lap_number"),
        *_DYNAMIC_STATE_COLUMNS,
        "best_lap_time_ms",
        *SECTOR_TIME_COLUMNS,
        "tire_compound",
        "weather",
        indicator(is_pit_stop).alias("pit"),
        F.when(is_pit_stop, F.col("next_tire_compound"))
        .otherwise("")
        .alias("compound"),
        driving_mode(F.col("last_lap_time_ms"), F.col("best_lap_time_ms")).alias(
            "driving_mode"
        ),
        (F.col("position") - F.col("next_position")).alias("reward"),
        *(f"next_{name}" for name in (*_DYNAMIC_STATE_COLUMNS, "tire_compound")),
    )


def count_per_race(transitions_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Count the transitions for each race in ``races_df``, which must be distinct. Races with none get 0."""
    counts_df = races_df.join(
        transitions_df.groupBy(*RACE_KEY).count(), list(RACE_KEY), "left"
    )
    return counts_df.select(
        race_id().alias("race_id"),
        *RACE_KEY,
        F.coalesce("count", F.lit(0)).alias("transitions"),
    )
