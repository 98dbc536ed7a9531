"""Tests for the physical plan properties that the operators rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from stintlake.operators import anomalies, backtest, encoding, telemetry
from stintlake.operators.conform import deduplicate_timed_laps
from stintlake.operators.joins import join_salted
from stintlake.plans.state_store import build_lake_state
from stintlake.queries import all_queries
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import materialize
from tests.building import table
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys, settings):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("race_gaps", 2),
        ("positions_and_overtakes", 4),
        ("safety_car_laps", 4),
        ("telemetry_gap_fill", 2),
        ("undercut_windows", 2),
        ("column_expectations", 1),
        ("approx_telemetry_profile", 1),
        ("pit_recommendations", 0),
        ("slice_labels", 0),
    ],
)
def test_query_has_expected_shuffle_count(spark, awkward_dir, plan_of, name, shuffles):
    assert (
        plan_of(all_queries()[name](spark, awkward_dir)).count("Exchange ") == shuffles
    )


@pytest.mark.parametrize(
    "name", ["lap_standings", "race_snapshots", "pit_windows", "actual_strategies"]
)
def test_queries_on_race_state_add_no_shuffle(spark, awkward_dir, plan_of, name):
    state_plan = plan_of(build_lake_state(Lake(spark, awkward_dir)))
    assert plan_of(all_queries()[name](spark, awkward_dir)).count(
        "Exchange "
    ) == state_plan.count("Exchange ")


def test_telemetry_is_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, plan_of
):
    (scan,) = re.findall(
        r"FileScan .*telemetry_all.*",
        plan_of(all_queries()["clean_laps"](spark, awkward_dir)),
    )
    assert "EqualTo(session_type,R)" in scan
    assert not re.search("rpm|distance|drs", scan)


def test_driver_profiles_use_materialized_summaries_without_rescanning_telemetry(
    spark, awkward_dir, plan_of
):
    assert "telemetry_all" not in plan_of(
        all_queries()["driver_behaviour"](spark, awkward_dir)
    )


def test_rank_limits_apply_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(all_queries()["best_strategies"](spark, awkward_dir)),
    )


def test_latest_files_are_selected_without_shuffling_content(
    spark, awkward_dir, capsys
):
    all_queries()["csv_union_by_year"](spark, awkward_dir).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_race_state_never_uses_driver_as_sole_join_key(spark, awkward_dir, plan_of):
    plan = plan_of(build_lake_state(Lake(spark, awkward_dir)))
    assert not re.search(r"Join \[(driver_id|code)#[0-9]+\]", plan)


def with_hot_key(df, condition):
    """Introduce skew by appending 20,000 copies of one row matching ``condition``, spread across multiple files."""
    duplicates_df = (
        df.filter(condition)
        .limit(1)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(20_000))))
    )
    return materialize(df.union(duplicates_df.drop("col")).repartition(8))


def read_laps_with_hot_circuit(lake):
    return with_hot_key(
        lake.read("session_laps"), "circuit_id = 'ring' AND lap_time = 90"
    )


SKEWED_JOINS = {
    "samples and tyres": lambda lake: telemetry.harmonize_eras(
        with_hot_key(lake.read("telemetry_all"), "season = 2024 AND driver IS NULL"),
        lake.read("session_laps"),
    ),
    "laps and circuit means": lambda lake: anomalies.find_outlier_laps(
        read_laps_with_hot_circuit(lake)
    ),
    "laps and label codes": lambda lake: encoding.with_label_code(
        read_laps_with_hot_circuit(lake),
        encoding.fit_label_codes(lake.read("session_laps"), ["circuit_id"]),
        "circuit_id",
        "code",
    ),
}


@pytest.mark.parametrize("join", SKEWED_JOINS)
def test_aqe_splits_skewed_join_key_across_tasks(
    spark, awkward_dir, plan_of, settings, join
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = SKEWED_JOINS[join](Lake(spark, awkward_dir))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).withColumn(
        "key", F.expr("CASE WHEN id < 100 THEN 1 WHEN id < 200 THEN id % 17 END")
    )
    lookup_df = spark.range(12).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    assert_same_rows(
        join_salted(skewed_df, lookup_df, ["key"], "id", how, rows_per_salt=10),
        skewed_df.join(lookup_df, "key", how),
    )


def test_single_driver_candidates_are_spread_across_partitions_without_aqe(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    strategy_df = table("strategies", "driver_id stops", [("ada", [])])
    candidates_df = strategy_df.withColumn(
        "strategy_id", F.explode(F.sequence(F.lit(1), F.lit(240_000)))
    )
    laps_df = deduplicate_timed_laps(
        table("laps_all", "driver_id lap lap_time", [("ada", 1, "90")])
    )
    partition_counts_df = (
        backtest.compare_with_actual(candidates_df, laps_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert tuple(
        partition_counts_df.agg(F.sum("count"), F.max("count") < 100_000).first()
    ) == (240_000, True)
