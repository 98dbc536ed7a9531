"""Tests for race state against hand-computed values, and for the jobs that persist it."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stintlake.operators import conform, race_state, transitions
from stintlake.plans.ledger import LOAD_NO_COLUMN
from stintlake.plans.state_store import StateStore, build_transitions
from stintlake.sources.tables import Table
from tests.building import make_dataframe, records, table, values, write_table

LAP_COLUMNS = "driver_id lap position lap_time"
LAPS = [
    ("ada", 1, 1, "1:30.000"),
    ("ada", 2, 2, "no time"),
    ("ada", 4, 1, "88"),
    ("bo", 1, 2, "1:31.500"),
    ("bo", 1, 2, "1:35.000"),
    ("bo", 2, 1, "1:34.000"),
    (None, 1, 3, "1:00.000"),
]


@pytest.fixture(scope="module")
def state():
    pit_stops_df = table(
        "pit_stops", "driver_id lap", [("ada", 2), ("ada", 2), ("ada", 3)]
    )
    session_laps_df = table(
        "session_laps",
        "session_type lap_number compound tyre_life rainfall",
        [
            ("R", 2, "HARD", 7, "TRUE"),
            ("R", 2, "HARD", 7, "TRUE"),
            ("Q", 1, "SOFT", 1, "1"),
        ],
        driver="ADA",
    )
    drivers_df = table("drivers", "driver_id code", [("ada", "ADA")])
    return race_state.build_state_vectors(
        table("laps_all", LAP_COLUMNS, LAPS), pit_stops_df, session_laps_df, drivers_df
    ).cache()


def test_gaps_and_best_lap_times_skip_untimed_laps(state):
    assert values(
        state,
        "gap_to_leader",
        "gap_to_ahead",
        "best_lap_time_ms",
        by="driver_id lap_number",
    ) == [
        (0.0, None, 90_000),
        (None, None, None),
        (0.0, None, 88_000),
        (1.5, 1.5, 91_500),
        (0.0, None, 91_500),
    ]


def test_pit_stops_tyres_and_fuel_are_derived_from_recorded_race_laps(state):
    driver_df = state.filter("driver_id = 'ada'")
    assert values(
        driver_df,
        "pit_stops_count",
        "tire_compound",
        "weather",
        "fuel_remaining_kg",
        by="lap_number",
    ) == [
        (0, None, "dry", 110.0),
        (1, "HARD", "wet", 82.5),
        (1, None, "dry", 27.5),
    ]


def test_transitions_pair_consecutive_rows_across_missing_laps(state):
    transitions_df = transitions.transitions(state)
    assert values(
        transitions_df,
        "pit",
        "compound",
        "driving_mode",
        "reward",
        by="driver_id lap_number",
    ) == [
        (1, "HARD", "PUSH", -1),
        (0, "", "BALANCED", 1),
        (0, "", "PUSH", 1),
    ]


def test_conform_feed_accepts_column_aliases_and_interval_lap_times():
    feed_df = make_dataframe(
        "race_id string, Driver string, LapNumber double", [("2024_3", "ADA", 2.0)]
    )
    timed_df = feed_df.withColumn("LapTime", F.make_dt_interval(secs=F.lit(91.5)))
    conformed_row = conform.conform_feed(timed_df, "own").first()
    assert tuple(conformed_row) == (
        "own",
        "2024_3",
        2024,
        3,
        "R",
        "ADA",
        2,
        91_500,
        None,
        None,
    )
    with pytest.raises(ValueError, match="lap_time"):
        conform.conform_feed(feed_df, "own")


def test_results_without_season_fall_back_to_year_or_default():
    results_df = table("race_results", "driver", [("{'driverId': 'ada'}",)])
    assert values(
        conform.normalize_results(results_df.withColumnRenamed("season", "year")),
        "race_id",
    ) == ["2024_1"]
    assert values(
        conform.normalize_results(results_df.drop("season")), "race_id", "driver_id"
    ) == [("2020_1", "ada")]


def write_laps_lake(directory, races, laps=LAPS):
    rows = [
        row
        for season, round_no in races
        for row in records(LAP_COLUMNS, laps, season=season, round=round_no)
    ]
    return write_table(directory, "laps_all", rows)


def test_refresh_writes_only_missing_or_forced_races(spark, tmp_path, monkeypatch):
    lake_dir = write_laps_lake(tmp_path / "lake", [(2023, 1), (2024, 1), (2024, 2)])
    store = StateStore(spark, str(tmp_path))
    first_load = store.refresh(lake_dir, [2023])
    with monkeypatch.context() as patch:
        patch.setattr(
            "stintlake.sources.files.publish_json", Mock(side_effect=OSError("stopped"))
        )
        with pytest.raises(OSError, match="stopped"):
            store.refresh(lake_dir)
    assert values(store.read().select("race_id").distinct(), "race_id") == ["2023_1"]

    second_load = store.refresh(lake_dir)
    paths_before = set(Path(store.path).rglob("*"))
    assert store.refresh(lake_dir) is None
    assert set(Path(store.path).rglob("*")) == paths_before

    monkeypatch.setattr("stintlake.plans.state_store.MAX_RACES_IN_MEMORY", 0)
    forced_load = store.refresh(lake_dir, force_races=["2024_2"])
    loads_df = store.read().groupBy("race_id", LOAD_NO_COLUMN).count()
    assert values(loads_df, "race_id", LOAD_NO_COLUMN) == [
        ("2023_1", first_load),
        ("2024_1", second_load),
        ("2024_2", forced_load),
    ]
    assert values(loads_df, "count") == [5, 5, 5]
    # This lake has no pit_stops, session_laps or drivers table.
    driver_df = store.read_driver(2024, 2, "bo").filter("lap_number = 1")
    assert values(
        driver_df, "gap_to_leader", "pit_stops_count", "tire_age_laps", "weather"
    ) == [(1.5, 0, 0, "dry")]


def test_rerun_replaces_transitions_and_reports_races_with_zero_transitions(
    spark, tmp_path
):
    build_transitions(
        spark,
        write_laps_lake(tmp_path / "first", [(2017, 1), (2024, 1), (2024, 2)]),
        str(tmp_path),
    )
    transitions_df = build_transitions(
        spark, write_laps_lake(tmp_path / "later", [(2024, 2)], LAPS[:1]), str(tmp_path)
    )
    assert values(transitions_df, "race_id") == ["2024_1"] * 3
    counts_df = Table(spark, f"{tmp_path}/transition_counts").read()
    assert values(counts_df, "race_id", "transitions") == [("2024_1", 3), ("2024_2", 0)]
