"""Queries on the timing feed and results: conformed laps, gaps, race state and catalogs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.columns import lookup
from stintlake.functions.racing import TIMED_LAP_KEY
from stintlake.operators import catalog, conform, race_state
from stintlake.operators.race_state import STATE_COLUMNS
from stintlake.plans.ledger import LOAD_NO_COLUMN
from stintlake.plans.state_store import StateStore, build_lake_state
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import generate_output_path


def conform_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both lap feeds into one schema with common names, race ids and times in milliseconds."""
    lake = Lake(spark, data_dir)
    timing_laps = conform.conform_feed(lake.read("laps_all"), "timing")
    return timing_laps.union(conform.conform_feed(lake.read("session_laps"), "session"))


def conform_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race results with normalized driver, constructor and race ids."""
    return conform.normalize_results(Lake(spark, data_dir).read("race_results"))


def normalize_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the timing feed to one row per driver and lap, with lap times in milliseconds."""
    return conform.deduplicate_timed_laps(Lake(spark, data_dir).read("laps_all"))


def race_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's elapsed time per lap and the gaps in seconds to the leader and the car ahead."""
    gaps = race_state.compute_lap_gaps(Lake(spark, data_dir).read("laps_all"))
    return gaps.select(*TIMED_LAP_KEY, "cum_time_ms", "gap_to_leader", "gap_to_ahead")


def enrich_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each timed lap with tyres, sector times and weather from the session laps."""
    lake = Lake(spark, data_dir)
    laps = conform.deduplicate_timed_laps(lake.read("laps_all")).select(*TIMED_LAP_KEY)
    return race_state.with_session_data(
        laps, lake.read("drivers"), lake.read("session_laps")
    )


def race_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each driver's per-lap race state, stored by season and round."""
    return (
        StateStore(spark, generate_output_path(spark, "state"))
        .rebuild(data_dir)
        .select(*STATE_COLUMNS)
    )


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored race after a backfill through 2022, an incremental refresh and a forced reload of 2024."""
    store = StateStore(spark, generate_output_path(spark, "refresh"))
    seasons = [
        row.season
        for row in Lake(spark, data_dir)
        .read("laps_all")
        .select("season")
        .distinct()
        .collect()
    ]
    load_numbers = [
        store.refresh(data_dir, [season for season in seasons if season <= 2022]),
        store.refresh(data_dir, seasons),
        store.refresh(data_dir, seasons, force_seasons=[2024]),
    ]
    if not store.exists():
        store.create(store.numbered(build_lake_state(Lake(spark, data_dir))).schema)
    run_no_by_load_no = {
        load_no or 0: run_no for run_no, load_no in enumerate(load_numbers, 1)
    }
    return (
        store.read()
        .groupBy("race_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("driver_id").alias("drivers"),
            F.sum("last_lap_time_ms").alias("total_lap_time_ms"),
            F.sum("pit_stop_flag").alias("pit_laps"),
            lookup(F.max(LOAD_NO_COLUMN), run_no_by_load_no)
            .cast("bigint")
            .alias("written_in_run"),
        )
    )


def feature_table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored race state for the first driver of the latest race, for 2024, and for 2021 to 2023."""
    store = StateStore(spark, generate_output_path(spark, "select"))
    state = store.rebuild(data_dir)
    driver_race_keys = state.select("season", "round", "driver_id")
    latest_key = driver_race_keys.orderBy(
        F.desc("season"), F.desc("round"), "driver_id"
    ).first()
    results_by_request = {
        "driver_race": store.read_driver(*latest_key) if latest_key else state,
        "one_season": store.read_seasons([2024]),
        "many_seasons": store.read_seasons([2021, 2022, 2023]),
    }
    labelled_dfs = (
        df.select(F.lit(request).alias("request"), *STATE_COLUMNS)
        for request, df in results_by_request.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def lap_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running order for each lap of each race, with gaps, tyres and pit stops."""
    return race_state.build_standings(build_lake_state(Lake(spark, data_dir)))


def race_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per race and lap with the race length, conditions and full running order."""
    return race_state.build_lap_snapshots(build_lake_state(Lake(spark, data_dir)))


def race_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the races that have lap data, in order, with their name and circuit."""
    lake = Lake(spark, data_dir)
    return catalog.build_race_catalog(
        lake.read("laps_all"), lake.read_or_empty("race_results")
    )


def driver_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each driver's career races, wins, podiums, points and seasons."""
    lake = Lake(spark, data_dir)
    return catalog.compute_career_totals(
        lake.read_or_empty("race_results"), lake.read("laps_all"), lake.read("drivers")
    )
