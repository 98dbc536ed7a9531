"""Q-values for pitting versus staying out, computed by value iteration over the recorded transitions.

Transitions are first aggregated to one row per tyre state, action and next tyre state. The states are hash-partitioned
into blocks of bounded size. In each round, a task iterates one block to convergence while holding the values of states
in other blocks fixed. Nearly all transitions stay on the same tyres, and so in the same block, so few rounds are needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.sources.workspace import materialize, create_small_dataframe

AGE_BAND_LAPS = 5
DISCOUNT_FACTOR = 0.9
CONVERGENCE_TOLERANCE = 1e-9
TRANSITIONS_PER_BLOCK = 200_000
# Number of consecutive age bands of a compound that are assigned to the same block.
AGE_BANDS_PER_GROUP = 32

_STATE_KEYS = ["compound", "age_band"]
_NEXT_STATE_KEYS = ["next_compound", "next_age_band"]
_STATE_ACTION_KEYS = [*_STATE_KEYS, "pit"]
_Q_VALUES_SCHEMA = "compound string, age_band bigint, pit bigint, transitions bigint, q_value double, settled boolean"


def _aggregate_transitions(records: DataFrame, band_laps: int) -> DataFrame:
    return (
        records.where(F.col("reward").isNotNull())
        .groupBy(
            F.upper("tire_compound").alias("compound"),
            F.floor(F.col("tire_age_laps") / band_laps).alias("age_band"),
            "pit",
            F.upper("next_tire_compound").alias("next_compound"),
            F.floor(F.col("next_tire_age_laps") / band_laps).alias("next_age_band"),
        )
        .agg(F.count("*").alias("times"), F.sum("reward").alias("rewards"))
    )


def _run_value_iteration_round(
    transitions: DataFrame, q_values: DataFrame, discount: float, tolerance: float
) -> DataFrame:
    """Return updated Q-values. A block is ``settled`` if its first iteration changed no value by more than ``tolerance``."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        grouped = block.groupby(_STATE_ACTION_KEYS, as_index=False, dropna=False)
        state_actions = grouped.agg(
            transitions=("times", "sum"), q_value=("q_value", "max")
        )
        state_action_idx = grouped.ngroup()
        state_idx, states = pd.MultiIndex.from_frame(
            state_actions[_STATE_KEYS]
        ).factorize()
        next_state_idx = states.get_indexer(
            pd.MultiIndex.from_frame(block[_NEXT_STATE_KEYS])
        )
        current_q = state_actions.q_value.to_numpy()
        max_delta = np.inf
        iterations = 0
        while max_delta > tolerance:
            state_values = np.full(len(states), -np.inf)
            np.maximum.at(state_values, state_idx, current_q)
            next_values = np.where(
                next_state_idx >= 0, state_values[next_state_idx], block.worth
            )
            updated_q = (
                np.bincount(
                    state_action_idx,
                    block.rewards + discount * block.times * next_values,
                )
                / state_actions.transitions.values
            )
            current_q, max_delta, iterations = (
                updated_q,
                np.abs(updated_q - current_q).max(),
                iterations + 1,
            )
        return state_actions.assign(q_value=current_q, settled=iterations == 1)

    next_state_values = (
        q_values.groupBy(*_STATE_KEYS)
        .agg(F.max("q_value"))
        .toDF(*_NEXT_STATE_KEYS, "worth")
    )
    joined = transitions.join(
        q_values.select(*_STATE_ACTION_KEYS, "q_value"), _STATE_ACTION_KEYS, "left"
    ).join(next_state_values, _NEXT_STATE_KEYS, "left")
    return (
        joined.fillna(0.0, ["q_value", "worth"])
        .groupBy("block")
        .applyInPandas(solve_block, _Q_VALUES_SCHEMA)
    )


def compute_q_values(
    records: DataFrame,
    band_laps: int = AGE_BAND_LAPS,
    discount: float = DISCOUNT_FACTOR,
    tolerance: float = CONVERGENCE_TOLERANCE,
    moves_per_block: int = TRANSITIONS_PER_BLOCK,
) -> DataFrame:
    """Compute ``q_value``, the discounted positions gained, for each observed compound, tyre age band and action."""
    if not 0 <= discount < 1:
        raise ValueError(
            "The values only converge for a discount from 0 up to, but not including, 1"
        )
    transitions = materialize(_aggregate_transitions(records, band_laps))
    state_group_hash = F.xxhash64(
        "compound", F.floor(F.col("age_band") / AGE_BANDS_PER_GROUP)
    )
    transitions = transitions.withColumn(
        "block",
        F.pmod(state_group_hash, F.lit(transitions.count() // moves_per_block + 1)),
    )
    q_values = create_small_dataframe(records.sparkSession, [], _Q_VALUES_SCHEMA)
    while True:
        q_values = materialize(
            _run_value_iteration_round(transitions, q_values, discount, tolerance)
        )
        if q_values.where(~F.col("settled")).isEmpty():
            return q_values.drop("settled")
