"""Tests for strategy costs, backtests, pit recommendations and Q-values on hand-computed races."""

from collections import defaultdict
from random import Random
from statistics import fmean

import pytest

from stintlake.operators import advice, backtest, policy, race_state, strategy_costs
from stintlake.operators.conform import deduplicate_timed_laps
from stintlake.operators.strategy_costs import CostModel
from stintlake.plans import backtesting
from stintlake.queries import load_sql_definitions, strategy
from tests.building import make_dataframe, table, values
from tests.comparison import run_sql

# Lap 2 is missing for ada, so it is imputed with their mean of 91 seconds; cy retires after one lap.
LAPS = [
    *[("ada", 1, "90"), ("ada", 3, "91"), ("ada", 4, "92")],
    *[("bo", 1, "91"), ("bo", 2, "91"), ("bo", 3, "91"), ("bo", 4, "91.48")],
    ("cy", 1, "95"),
]


def laps():
    return table("laps_all", "driver_id lap lap_time", LAPS, position=1)


def plans(*stop_lists):
    rows = enumerate(
        [{"pit_lap": lap, "compound": compound} for lap, compound in stops]
        for stops in stop_lists
    )
    return table("strategies", "strategy_id stops", rows, driver_id="ada")


def state():
    tyre_rows = [(3, "SOFT", 3), (4, "Intermediate", 1)]
    session_laps_df = table(
        "session_laps", "lap_number compound tyre_life", tyre_rows, driver="ADA"
    )
    pit_stops_df = table("pit_stops", "driver_id lap", [("ada", 3)])
    drivers_df = table("drivers", "driver_id code", [("ada", "ADA")])
    return race_state.build_state_vectors(
        laps(), pit_stops_df, session_laps_df, drivers_df
    )


@pytest.mark.parametrize(
    ("wear_every_stint", "second_lap"), [(False, 91.0), (True, 91.08)]
)
def test_pit_stop_adds_time_loss_and_changes_compound_from_pit_lap(
    wear_every_stint, second_lap
):
    model = CostModel(wear_every_stint=wear_every_stint)
    lap_costs_df = strategy_costs.compute_lap_costs(
        plans([(99, "WET"), (3, "hard")]), deduplicate_timed_laps(laps()), model
    )
    assert values(lap_costs_df, "compound", by="lap_number") == [
        "SOFT",
        "SOFT",
        "HARD",
        "HARD",
    ]
    assert values(lap_costs_df, "lap_time_s", by="lap_number") == pytest.approx(
        [90, second_lap, 116.8, 92.83]
    )


@pytest.mark.parametrize(
    ("by_laps_completed", "positions"), [(False, [2, 3]), (True, [1, 2])]
)
def test_ties_break_by_smaller_id_and_retired_cars_lead_unless_ranked_by_laps(
    by_laps_completed, positions
):
    candidates_df = plans([], [(1, "SOFT")])
    comparison_df = backtest.compare_with_actual(
        candidates_df,
        deduplicate_timed_laps(laps()),
        by_laps_completed=by_laps_completed,
    )
    assert values(
        comparison_df, "simulated_total_time_s", "simulated_position"
    ) == list(zip([364.48, 389.48], positions))


@pytest.mark.parametrize(
    ("by_fitted_compound", "compound_matches"), [(False, 0), (True, 1)]
)
def test_matches_stops_within_two_laps_and_compounds_in_order(
    by_fitted_compound, compound_matches
):
    strategies_df = plans([(6, "SOFT"), (5, "HARD"), (1, "inter")])
    matches_df = backtest.match_stops(
        strategies_df, state(), by_fitted_compound=by_fitted_compound
    )
    assert values(matches_df, *backtest.MATCH_COUNTS) == [(2, 3, compound_matches, 1)]


def test_pit_window_request_resolves_as_of_lap_or_falls_back_to_default():
    requests_df = table("strategies", "driver_id", [("ada",), ("ada",), ("nobody",)])
    pit_windows_df = advice.resolve_window_requests(
        requests_df, advice.with_pit_windows(state()), as_of_lap=3
    )
    assert values(pit_windows_df, "driver_id", "as_of_lap", *advice.DEFAULT_WINDOW) == [
        ("ada", 3, 17, 19, "SOFT"),
        ("nobody", None, 25, 35, "HARD"),
    ]


def test_one_stop_backtest_reports_metrics_per_selected_season_and_basis(
    spark, awkward_dir, tmp_path
):
    result = backtesting.backtest_one_stop_rule(
        spark, awkward_dir, str(tmp_path), seasons=[2023]
    )
    strategy_count = result.strategies.filter("basis = 'first_lap'").count()
    assert values(result.measures, "season", "basis", "strategies_validated") == [
        (2023, "first_lap", strategy_count),
        (2023, "last_lap", strategy_count),
    ]


def brute_force_values(transitions, discount):
    """Compute reference Q-values by running value iteration over the individual transitions."""
    outcomes_by_state_action = defaultdict(list)
    for row in transitions:
        if row["reward"] is not None:
            next_state = (
                row["next_tire_compound"].upper(),
                row["next_tire_age_laps"] // 5,
            )
            state_action = (
                row["tire_compound"].upper(),
                row["tire_age_laps"] // 5,
                row["pit"],
            )
            outcomes_by_state_action[state_action].append((row["reward"], next_state))
    q_values = dict.fromkeys(outcomes_by_state_action, 0.0)
    for _ in range(250):
        state_values = {
            key[:2]: value
            for key, value in sorted(q_values.items(), key=lambda item: item[1])
        }
        q_values = {
            key: fmean(
                reward + discount * state_values.get(next_state, 0)
                for reward, next_state in outcomes
            )
            for key, outcomes in outcomes_by_state_action.items()
        }
    return {
        key: (len(outcomes_by_state_action[key]), pytest.approx(value, abs=1e-7))
        for key, value in q_values.items()
    }


def test_q_values_satisfy_bellman_equation(spark, awkward_dir):
    transitions = run_sql(
        awkward_dir, load_sql_definitions()["rl_transitions"]
    ).to_pylist()
    actual = {
        row[:3]: row[3:]
        for row in strategy.pit_policy_values(spark, awkward_dir).collect()
    }
    assert actual == brute_force_values(transitions, 0.9)


def test_q_values_match_reference_when_states_span_multiple_blocks():
    rng = Random(2)
    rows = [
        tuple(
            map(
                rng.choice, ("ab", range(10), (0, 1), "abcccc", range(10), range(-3, 2))
            )
        )
        for _ in range(60)
    ]
    transitions_df = make_dataframe(
        """tire_compound string, tire_age_laps bigint, pit bigint,
           next_tire_compound string, next_tire_age_laps bigint, reward bigint""",
        rows,
    )
    actual_rows = policy.compute_q_values(
        transitions_df, discount=0.9, moves_per_block=3
    ).collect()
    assert {row[:3]: row[3:] for row in actual_rows} == brute_force_values(
        transitions_df.collect(), 0.9
    )
    with pytest.raises(ValueError, match="converge"):
        policy.compute_q_values(transitions_df, discount=1)
