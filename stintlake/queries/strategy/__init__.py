"""Queries on pit strategy: windows, costs, backtests, recommendations and RL transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.racing import RACE_KEY, STORE_LAP_KEY
from stintlake.operators import advice, backtest, policy, strategy_costs, transitions
from stintlake.operators.conform import deduplicate_timed_laps
from stintlake.plans import backtesting
from stintlake.plans.state_store import (
    TRANSITION_SEASONS,
    build_transitions,
    build_lake_state,
)
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import generate_output_path


def pit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's pit window and next compound as of each lap."""
    windows = advice.with_pit_windows(build_lake_state(Lake(spark, data_dir)))
    return windows.select(
        "race_id", "driver_id", "lap_number", "is_latest", *advice.DEFAULT_WINDOW
    )


def pit_window_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pit window for each driver with submitted strategies, or the default if they have no laps."""
    lake = Lake(spark, data_dir)
    return advice.resolve_window_requests(
        lake.read("strategies"), advice.with_pit_windows(build_lake_state(lake))
    )


def strategy_lap_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-lap costs for each candidate strategy, using the driver's actual lap times as the baseline."""
    lap_costs = backtesting.cost_strategies(
        spark, data_dir, generate_output_path(spark, "costs")
    )
    return lap_costs.select("strategy_id", "lap_number", "compound", "lap_time_s")


def rejected_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate strategies that cannot be scored, with the rejection reason."""
    lake = Lake(spark, data_dir)
    return strategy_costs.find_rejected_strategies(
        lake.read("strategies"), deduplicate_timed_laps(lake.read("laps_all"))
    )


def strategy_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each candidate strategy within the actual field and compare it with the driver's actual result."""
    lake = Lake(spark, data_dir)
    return backtest.compare_with_actual(
        lake.read("strategies"), deduplicate_timed_laps(lake.read("laps_all"))
    )


def best_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three lowest-cost candidates per driver and race, accounting for tyre wear in every stint."""
    lake = Lake(spark, data_dir)
    return strategy_costs.select_top_strategies(
        lake.read("strategies"), deduplicate_timed_laps(lake.read("laps_all"))
    )


def actual_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's actual pit stops and compounds."""
    return backtest.stops_made(build_lake_state(Lake(spark, data_dir)))


def stop_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each candidate's stops match the actual stops on timing and on compound."""
    lake = Lake(spark, data_dir)
    return backtest.match_stops(lake.read("strategies"), build_lake_state(lake))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the candidate strategies and return position error and stop accuracy per season."""
    return backtesting.backtest_strategies(
        spark, data_dir, generate_output_path(spark, "backtest")
    ).measures


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the built-in one-stop rule for every driver in every race."""
    return backtesting.backtest_one_stop_rule(
        spark, data_dir, generate_output_path(spark, "rule")
    ).strategies.drop(*RACE_KEY)


def pit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a recommendation from each logged pit score, falling back to a fixed rule when the score is missing."""
    scores = advice.get_pit_scores(Lake(spark, data_dir).read("prediction_log"))
    return scores.select("prediction_id", *STORE_LAP_KEY, *advice.advice_columns())


def rl_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (state, action, reward, next state) transitions for each pair of consecutive laps from 2018 to 2024."""
    return build_transitions(
        spark, data_dir, generate_output_path(spark, "transitions")
    ).drop(*RACE_KEY)


def pit_policy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-values for pitting and staying out, by compound and tyre age bucket."""
    state = build_lake_state(
        Lake(spark, data_dir),
        lambda df: df.filter(F.col("season").isin(*TRANSITION_SEASONS)),
    )
    return policy.compute_q_values(transitions.transitions(state))
