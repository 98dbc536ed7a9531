"""Backtest pit strategies against actual finishing positions and pit stops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.functions.columns import record
from stintlake.functions.racing import RACE_KEY, full_compound_name, race_id
from stintlake.functions.text import null_to_empty
from stintlake.operators.advice import with_pit_windows
from stintlake.operators.race_state import driver_lap_window
from stintlake.operators.strategy_costs import (
    DRIVER_RACE_KEYS,
    CostModel,
    summarize_driver_races,
    penalty_ms,
    filter_scorable_summaries,
    filter_valid_plans,
    with_stints,
    join_driver_race_summary,
)

PIT_TOLERANCE_LAPS = 2
MATCH_COUNTS = (
    "pit_timing_matches",
    "pit_timing_total",
    "compound_matches",
    "compound_total",
)


def stops_made(race_state: DataFrame) -> DataFrame:
    """Return one row per actual pit stop, with the compounds on the pit lap and the following lap."""
    laps = race_state.withColumn(
        "next_compound",
        null_to_empty(F.lead("tire_compound").over(driver_lap_window())),
    )
    return laps.filter(F.col("pit_stop_flag") == 1).select(
        "race_id",
        "driver_id",
        F.col("pit_stops_count").alias("stop_index"),
        F.col("lap_number").alias("pit_lap"),
        null_to_empty("tire_compound").alias("compound"),
        "next_compound",
    )


def _summarize_with_actual_stops(
    race_state: DataFrame, *extra_aggs: Column, by_fitted_compound: bool = False
) -> DataFrame:
    """Apply :func:`summarize_driver_races` to race state, adding each driver's ``real_stops`` in lap order."""
    compound = (
        F.lead("tire_compound").over(driver_lap_window())
        if by_fitted_compound
        else F.col("tire_compound")
    )
    stop = F.when(
        F.col("pit_stop_flag") == 1,
        record(pit_lap=F.col("lap_number"), compound=null_to_empty(compound)),
    )
    laps = race_state.withColumns(
        {"lap_time_ms": F.col("last_lap_time_ms"), "stop": stop}
    )
    return summarize_driver_races(
        laps, F.sort_array(F.collect_list("stop")).alias("real_stops"), *extra_aggs
    )


def _with_field_finish_times(summaries: DataFrame) -> DataFrame:
    """Add the finishing times of all cars in the race to each driver's summary, for ranking candidate strategies."""
    finish = F.struct(
        F.coalesce("last_lap", F.lit(0)).alias("laps"), "actual_ms", "driver_id"
    )
    return summaries.withColumn(
        "field", F.collect_list(finish).over(Window.partitionBy(*RACE_KEY))
    )


def _with_simulated_result(
    plans: DataFrame, cost_model: CostModel, by_laps_completed: bool
) -> DataFrame:
    """Add ``simulated_ms`` and ``simulated_position`` to valid plans that include their driver's summary columns."""
    simulated_ms = F.col("simulated_ms")
    driver_id = F.col("driver_id")

    def is_ahead(rival: Column) -> Column:
        ahead = (rival["actual_ms"] < simulated_ms) | (
            (rival["actual_ms"] == simulated_ms) & (rival["driver_id"] < driver_id)
        )
        if by_laps_completed:
            ahead = (rival["laps"] > F.col("last_lap")) | (
                (rival["laps"] == F.col("last_lap")) & ahead
            )
        return ahead & (rival["driver_id"] != driver_id)

    return (
        with_stints(plans, cost_model)
        .withColumn("simulated_ms", F.col("base_ms") + penalty_ms())
        .withColumn(
            "simulated_position",
            (F.size(F.filter("field", is_ahead)) + 1).cast("bigint"),
        )
    )


def _match_counts(tolerance_laps: int) -> list[Column]:
    """Build columns that count the planned ``stops`` matching ``real_stops`` by timing and by compound."""
    planned = F.col("stops")
    actual = F.coalesce("real_stops", F.array())
    timing_matches = F.filter(
        planned,
        lambda stop: F.exists(
            actual,
            lambda actual_stop: F.abs(stop["pit_lap"] - actual_stop["pit_lap"])
            <= tolerance_laps,
        ),
    )
    compound_match_flags = F.zip_with(
        planned,
        actual,
        lambda stop, actual_stop: full_compound_name(stop["compound"])
        == full_compound_name(actual_stop["compound"]),
    )
    counts = (
        F.size(timing_matches),
        F.size(planned),
        F.size(F.filter(compound_match_flags, lambda is_match: is_match)),
        F.least(F.size(planned), F.size(actual)),
    )
    return [
        count.cast("bigint").alias(name) for name, count in zip(MATCH_COUNTS, counts)
    ]


def _evaluation_columns(tolerance_laps: int) -> list[Column | str]:
    delta = F.col("simulated_position") - F.col("actual_position")
    return [
        "actual_position",
        "simulated_position",
        delta.alias("position_delta"),
        *_match_counts(tolerance_laps),
    ]


def compare_with_actual(
    strategies: DataFrame,
    laps: DataFrame,
    cost_model: CostModel = CostModel(),
    by_laps_completed: bool = False,
) -> DataFrame:
    """Rank each scorable strategy against the other drivers' actual race times. Deltas are actual minus simulated.

    The default ranking uses total time only, which puts retired cars first; ``by_laps_completed``
    ranks by laps completed, then by time.
    """
    summaries = filter_scorable_summaries(
        _with_field_finish_times(summarize_driver_races(laps.repartition(*RACE_KEY)))
    )
    scored_df = _with_simulated_result(
        filter_valid_plans(join_driver_race_summary(strategies, summaries)),
        cost_model,
        by_laps_completed,
    )
    return scored_df.select(
        "strategy_id",
        *DRIVER_RACE_KEYS,
        "actual_position",
        "simulated_position",
        (F.col("actual_position") - F.col("simulated_position")).alias(
            "position_delta"
        ),
        (F.col("actual_ms") / 1000).alias("actual_total_time_s"),
        (F.col("simulated_ms") / 1000).alias("simulated_total_time_s"),
        ((F.col("actual_ms") - F.col("simulated_ms")) / 1000).alias("time_delta_s"),
    )


def match_stops(
    strategies: DataFrame,
    race_state: DataFrame,
    tolerance_laps: int = PIT_TOLERANCE_LAPS,
    by_fitted_compound: bool = False,
) -> DataFrame:
    """For each valid strategy, count stops within ``tolerance_laps`` of an actual stop, and in-order compound matches.

    An actual stop's compound is the one on the pit lap; ``by_fitted_compound`` uses the newly fitted one instead.
    """
    actual_stops = _summarize_with_actual_stops(
        race_state, by_fitted_compound=by_fitted_compound
    ).select(*DRIVER_RACE_KEYS, "real_stops")
    return filter_valid_plans(
        join_driver_race_summary(strategies, actual_stops, "left")
    ).select("strategy_id", *_match_counts(tolerance_laps))


def evaluate_strategies(
    strategies: DataFrame,
    race_state: DataFrame,
    cost_model: CostModel = CostModel(),
    by_laps_completed: bool = False,
    tolerance_laps: int = PIT_TOLERANCE_LAPS,
) -> DataFrame:
    """Return positions and stop match counts for each scorable strategy. The delta is simulated minus actual."""
    summaries = filter_scorable_summaries(
        _with_field_finish_times(_summarize_with_actual_stops(race_state))
    )
    scored_df = _with_simulated_result(
        filter_valid_plans(join_driver_race_summary(strategies, summaries)),
        cost_model,
        by_laps_completed,
    )
    return scored_df.select(
        "strategy_id", *DRIVER_RACE_KEYS, *_evaluation_columns(tolerance_laps)
    )


def evaluate_one_stop_rule(
    race_state: DataFrame,
    cost_model: CostModel = CostModel(),
    by_laps_completed: bool = False,
    tolerance_laps: int = PIT_TOLERANCE_LAPS,
) -> DataFrame:
    """Evaluate a single stop at the midpoint of each driver's pit window, as in :func:`evaluate_strategies`.

    ``basis`` indicates whether the window is as of the driver's first lap (a true forecast) or their last.
    Plans are built in the same aggregation that summarises the driver's race, which avoids a join.
    """
    midpoint = F.floor((F.col("window_start") + F.col("window_end")) / 2)
    stop = record(pit_lap=midpoint, compound=F.col("recommended_compound"))
    stop_by_basis = {
        "first_lap": F.min_by(stop, "lap_number"),
        "last_lap": F.max_by(stop, "lap_number"),
    }
    plans = F.array(
        *(
            record(basis=basis, stops=F.array(planned_stop))
            for basis, planned_stop in stop_by_basis.items()
        )
    )
    summaries = filter_scorable_summaries(
        _with_field_finish_times(
            _summarize_with_actual_stops(
                with_pit_windows(race_state, cost_model), plans.alias("plans")
            )
        )
    )
    scored_df = _with_simulated_result(
        filter_valid_plans(summaries.select("*", F.inline("plans"))),
        cost_model,
        by_laps_completed,
    )
    return scored_df.select(
        *RACE_KEY,
        race_id().alias("race_id"),
        "driver_id",
        "basis",
        F.col("stops")[0]["pit_lap"].alias("pit_lap"),
        F.col("stops")[0]["compound"].alias("compound"),
        *_evaluation_columns(tolerance_laps),
    )


def compute_accuracy_metrics(
    evaluations: DataFrame, group_cols: Sequence[str] = ("season",)
) -> DataFrame:
    """Compute position error and pooled stop accuracy for evaluated strategies. Accuracy is 0 if there are no stops."""

    def pooled_accuracy(prefix: str) -> Column:
        return F.coalesce(
            F.try_divide(F.sum(f"{prefix}_matches"), F.sum(f"{prefix}_total")),
            F.lit(0.0),
        )

    return evaluations.groupBy(*group_cols).agg(
        F.count_distinct(*RACE_KEY).alias("races_validated"),
        F.count_distinct(*DRIVER_RACE_KEYS).alias("drivers_validated"),
        F.count("*").alias("strategies_validated"),
        F.avg("position_delta").alias("mean_position_delta"),
        F.avg(F.abs("position_delta")).alias("mae_position"),
        pooled_accuracy("pit_timing").alias("pit_timing_accuracy"),
        pooled_accuracy("compound").alias("compound_accuracy"),
    )
