"""Jobs that compute pit strategy costs, run backtests and write the results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.operators import backtest, strategy_costs
from stintlake.operators.conform import deduplicate_timed_laps
from stintlake.operators.strategy_costs import CostModel
from stintlake.plans.state_store import build_lake_state
from stintlake.session import run_concurrently
from stintlake.sources.lake import Lake
from stintlake.sources.tables import Table


@dataclass(frozen=True)
class BacktestResult:
    """Saved backtest output: one row per evaluated strategy, plus aggregate accuracy metrics."""

    strategies: DataFrame
    measures: DataFrame


def cost_strategies(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    model: CostModel = CostModel(),
) -> DataFrame:
    """Write and return per-lap costs for scorable strategies. Rejected ones are written separately with a reason."""
    lake = Lake(spark, lake_folder)
    strategies_df = lake.read("strategies")
    laps_df = deduplicate_timed_laps(lake.read("laps_all"))
    lap_costs_df = strategy_costs.compute_lap_costs(strategies_df, laps_df, model)
    rejected_df = strategy_costs.find_rejected_strategies(strategies_df, laps_df)
    saved_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_folder}/costed_laps").overwrite(lap_costs_df),
        lambda: Table(spark, f"{output_folder}/rejected_strategies").overwrite(
            rejected_df
        ),
    )
    return saved_df


def _season_filter(seasons: Iterable[int] | None) -> Column:
    return F.lit(True) if seasons is None else F.col("season").isin(list(seasons))


def _save_backtest(
    evaluated_df: DataFrame, group_by: Sequence[str], folder: str
) -> BacktestResult:
    saved_df = Table(evaluated_df.sparkSession, f"{folder}/strategies").overwrite(
        evaluated_df
    )
    metrics_table = Table(
        evaluated_df.sparkSession, f"{folder}/measures", file_format="json"
    )
    return BacktestResult(
        saved_df,
        metrics_table.overwrite(backtest.compute_accuracy_metrics(saved_df, group_by)),
    )


def backtest_strategies(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    seasons: Iterable[int] | None = None,
    model: CostModel = CostModel(),
) -> BacktestResult:
    """Evaluate the lake's candidate strategies and compute metrics per season. Unscorable ones are skipped."""
    lake = Lake(spark, lake_folder)
    in_seasons = _season_filter(seasons)
    state_df = build_lake_state(lake, lambda df: df.filter(in_seasons))
    evaluated_df = backtest.evaluate_strategies(
        lake.read("strategies").filter(in_seasons), state_df, model
    )
    return _save_backtest(
        evaluated_df, ["season"], f"{output_folder}/strategy_backtest"
    )


def backtest_one_stop_rule(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    seasons: Iterable[int] | None = None,
    model: CostModel = CostModel(),
) -> BacktestResult:
    """Evaluate the built-in one-stop rule for every driver and race, and compute metrics per season and basis."""
    in_seasons = _season_filter(seasons)
    evaluated_df = backtest.evaluate_one_stop_rule(
        build_lake_state(Lake(spark, lake_folder), lambda df: df.filter(in_seasons)),
        model,
    )
    return _save_backtest(
        evaluated_df, ["season", "basis"], f"{output_folder}/rule_backtest"
    )
