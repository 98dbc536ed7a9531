"""The persisted race state table and the transitions derived from race state."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.racing import FIRST_TELEMETRY_SEASON, RACE_KEY, race_id
from stintlake.operators import transitions
from stintlake.operators.race_state import build_state_vectors
from stintlake.plans.ledger import (
    LOAD_NO_COLUMN,
    get_latest_load_numbers,
    find_races_loaded_since,
)
from stintlake.sources.lake import Lake
from stintlake.sources.tables import RaceTable, Table
from stintlake.sources.workspace import (
    collect_if_small,
    materialize,
    create_small_dataframe,
)

TRANSITION_SEASONS = range(FIRST_TELEMETRY_SEASON, 2025)
MAX_RACES_IN_MEMORY = 20_000
# The datasets, across both feeds, that race state is built from.
STATE_INPUT_DATASETS = ("laps", "pit_stops", "weather")


def build_lake_state(
    lake: Lake,
    race_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    laps: DataFrame | None = None,
) -> DataFrame:
    """Build state vectors from the lake, using ``laps`` instead of the lake's lap table if given.

    ``race_filter`` restricts the inputs to a subset of races and must keep each race complete. If the pit stop,
    session or driver tables are missing, defaults apply: no stops, unknown tyres and dry weather.
    """
    return build_state_vectors(
        race_filter(lake.read("laps_all") if laps is None else laps),
        race_filter(lake.read_or_empty("pit_stops")),
        race_filter(lake.read_or_empty("session_laps")),
        lake.read_or_empty("drivers"),
    )


def make_race_filter(races_df: DataFrame) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that filters a DataFrame to the given races, or None if there are none.

    The race keys are computed once, and materialized if there are too many to collect. In addition to the semi
    join, a range predicate on each season's rounds enables partition pruning and row group skipping.
    """
    races_df = races_df.select(*RACE_KEY).dropna().distinct()
    collected_rows = collect_if_small(races_df, MAX_RACES_IN_MEMORY)
    races_df = (
        materialize(races_df)
        if collected_rows is None
        else create_small_dataframe(
            races_df.sparkSession, map(Row.asDict, collected_rows), races_df.schema
        )
    )
    round_ranges = (
        races_df.groupBy("season").agg(F.min("round"), F.max("round")).collect()
    )
    in_range = F.lit(False)
    for season, min_round, max_round in round_ranges:
        in_range |= (F.col("season") == season) & F.col("round").between(
            min_round, max_round
        )
    return (
        (lambda df: df.filter(in_range).join(races_df, list(RACE_KEY), "left_semi"))
        if round_ranges
        else None
    )


class StateStore(RaceTable):
    """Race state vectors stored under ``root``, readable by race or season and refreshed incrementally by race.

    Each row's ``load_no`` is the table version in which it was computed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, f"{root}/race_state")

    def numbered(self, state_df: DataFrame) -> DataFrame:
        """Add the load number of the next write to the state vectors."""
        return state_df.withColumn(LOAD_NO_COLUMN, F.lit(self.version + 1).cast("long"))

    def rebuild(self, lake_folder: str, **metadata: object) -> DataFrame:
        """Recompute every race in the lake and return the stored rows."""
        return self.overwrite(
            self.numbered(build_lake_state(Lake(self.spark, lake_folder))), **metadata
        )

    def catch_up(self, lake_folder: str) -> None:
        """Recompute only the races in an ingested lake whose inputs have changed since the last call.

        These are races with newly loaded laps, pit stops or weather, and races with a driver whose code changed.
        """
        lake = Lake(self.spark, lake_folder)
        drivers_table = Table(self.spark, f"{lake_folder}/drivers")
        latest_loads = get_latest_load_numbers(lake) | {
            "drivers": drivers_table.version
        }
        processed_loads = self.notes.get("loads")
        if processed_loads is None:
            self.rebuild(lake_folder, loads=latest_loads)
        elif processed_loads != latest_loads:
            races_df = find_races_loaded_since(
                lake, processed_loads, STATE_INPUT_DATASETS
            )
            if latest_loads["drivers"] > processed_loads["drivers"]:
                changed_drivers_df = drivers_table.read().filter(
                    F.col("code_version") > processed_loads["drivers"]
                )
                affected_races_df = (
                    lake.read("laps_all")
                    .join(changed_drivers_df, "driver_id", "left_semi")
                    .select(*RACE_KEY)
                )
                races_df = materialize(races_df.union(affected_races_df).distinct())
            if race_filter := make_race_filter(races_df):
                self.replace(
                    self.numbered(build_lake_state(lake, race_filter)),
                    races_df,
                    loads=latest_loads,
                )

    def refresh(
        self,
        lake_folder: str,
        seasons: Iterable[int] | None = None,
        force_seasons: Iterable[int] = (),
        force_races: Iterable[str] = (),
    ) -> int | None:
        """Compute the races in ``seasons`` (all by default) that are not stored yet or are forced to refresh.

        Returns the load number of the write, or None if there was nothing to compute and nothing was written.
        """
        lake = Lake(self.spark, lake_folder)
        pending_df = (
            lake.read("laps_all")
            .dropna(subset=["driver_id", "lap"])
            .select(*RACE_KEY)
            .distinct()
        )
        if seasons is not None:
            pending_df = pending_df.filter(F.col("season").isin(list(seasons)))
        if self.exists():
            is_forced = F.col("season").isin(list(force_seasons)) | race_id().isin(
                list(force_races)
            )
            processed_df = (
                self.read()
                .select(*RACE_KEY, F.lit(True).alias("settled"))
                .distinct()
                .filter(~is_forced)
            )
            # An anti join would be pushed below the distinct and probe once per lap instead of once per race.
            pending_df = pending_df.join(processed_df, list(RACE_KEY), "left").filter(
                F.col("settled").isNull()
            )
        race_filter = make_race_filter(pending_df)
        return (
            self.replace(self.numbered(build_lake_state(lake, race_filter)))
            if race_filter
            else None
        )

    def read_driver(self, season: int, round_number: int, driver_id: str) -> DataFrame:
        """Read one driver's laps in one race. Gaps are returned as stored, so they reflect the whole field."""
        return self.read_race(season, round_number).filter(
            F.col("driver_id") == driver_id
        )


def build_transitions(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    seasons: Iterable[int] = TRANSITION_SEASONS,
) -> DataFrame:
    """Write the transitions for ``seasons`` and their counts per race, and return all stored transitions."""
    lake = Lake(spark, lake_folder)
    in_seasons = F.col("season").isin(list(seasons))
    races_df = lake.read("laps_all").filter(in_seasons).select(*RACE_KEY).distinct()
    table = RaceTable(spark, f"{output_folder}/transitions")
    table.replace(
        transitions.transitions(
            build_lake_state(lake, lambda df: df.filter(in_seasons))
        ),
        keys=races_df,
    )
    stored_df = table.read()
    counts_table = Table(spark, f"{output_folder}/transition_counts", RACE_KEY, "json")
    counts_table.replace(
        transitions.count_per_race(stored_df.filter(in_seasons), races_df)
    )
    return stored_df
