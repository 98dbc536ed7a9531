"""Track which landed files have been loaded into a lake, so that each run processes only new files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlake.functions.racing import RACE_KEY
from stintlake.sources.lake import Lake
from stintlake.sources.landing import LANDING_COLUMNS, Landing
from stintlake.sources.tables import Table
from stintlake.sources.workspace import materialize, create_small_dataframe

FEEDS = ("history", "sessions")
LOAD_NO_COLUMN = "load_no"
# All files for the same race and dataset are loaded together as one unit.
LOAD_UNIT_KEYS = (*RACE_KEY, "dataset")


@dataclass(frozen=True)
class PendingBatch:
    """The files pending load, the landing area filtered to those files, and the datasets they belong to."""

    files: DataFrame
    landing: Landing
    datasets: set[str]


class IngestionLedger(Table):
    """Table with one row per loaded file of a feed, including unreadable files, and its latest load number."""

    def __init__(self, lake: Lake, feed: str) -> None:
        super().__init__(lake.spark, f"{lake.folder}/loaded_{feed}", LOAD_UNIT_KEYS)

    def due(self, landing: Landing, files_df: DataFrame) -> PendingBatch:
        """Return all current files of each load unit that has an unloaded file. File contents are not read."""
        if self.exists():
            loaded_df = self.read().select(F.struct(*LANDING_COLUMNS).alias("loaded"))
            new_files_df = files_df.join(
                loaded_df, F.struct(*LANDING_COLUMNS) == F.col("loaded"), "left_anti"
            )
            files_df = files_df.join(
                new_files_df.select(*LOAD_UNIT_KEYS), list(LOAD_UNIT_KEYS), "left_semi"
            )
        pending_df = materialize(files_df)
        min_landed_at, datasets = pending_df.agg(
            F.min("landed_at"), F.collect_set("dataset")
        ).first()
        return PendingBatch(
            pending_df, landing.only(pending_df, min_landed_at), set(datasets)
        )

    def record(self, files_df: DataFrame) -> None:
        """Mark files as loaded. Call this last, so that a retry after an interrupted run reloads them idempotently."""
        self.replace(
            files_df.withColumn(LOAD_NO_COLUMN, F.lit(self.version + 1).cast("long"))
        )


def get_latest_load_numbers(lake: Lake) -> dict[str, int]:
    """Return the latest load number for each feed."""
    return {feed: IngestionLedger(lake, feed).version for feed in FEEDS}


def find_races_loaded_since(
    lake: Lake, load_numbers: Mapping[str, int], datasets: Iterable[str]
) -> DataFrame:
    """Return the races with any of ``datasets`` loaded since an earlier :func:`get_latest_load_numbers` result."""
    ledgers = {feed: IngestionLedger(lake, feed) for feed in FEEDS}
    in_datasets = F.col("dataset").isin(list(datasets))
    changed_race_dfs = (
        ledger.read()
        .filter(in_datasets & (F.col(LOAD_NO_COLUMN) > load_numbers[feed]))
        .select(*RACE_KEY)
        for feed, ledger in ledgers.items()
        if ledger.version > load_numbers[feed]
    )
    return reduce(
        DataFrame.union,
        changed_race_dfs,
        create_small_dataframe(lake.spark, [], "season bigint, round bigint"),
    )
