"""Streaming job that updates the stored race state from lap timings and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stintlake.plans.state_store import StateStore, build_lake_state, make_race_filter
from stintlake.sources.lake import Lake
from stintlake.sources.tables import RaceTable
from stintlake.streaming.runner import StreamOptions, start


def received_laps(spark: SparkSession, output_folder: str) -> RaceTable:
    """Return the table of all raw lap timings received."""
    return RaceTable(spark, f"{output_folder}/received_laps")


def start_race_state(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that reads the lake's ``laps_all`` and updates the :class:`StateStore` under ``output_folder``.

    A late lap changes that driver's subsequent laps and every other driver's gaps. Each batch is therefore
    appended to the raw laps table, and only the affected races are recomputed from it.
    """
    lake = Lake(spark, lake_folder)
    raw_laps_table = received_laps(spark, output_folder)
    store = StateStore(spark, output_folder)
    timings_df = lake.read_stream("laps_all", options.files_per_batch)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_laps_table.append(batch_df, batch_id)
        if race_filter := make_race_filter(batch_df):
            store.replace(
                store.numbered(
                    build_lake_state(lake, race_filter, laps=raw_laps_table.read())
                )
            )

    raw_laps_table.create(timings_df.schema)
    if not store.exists():
        store.create(store.numbered(build_lake_state(lake)).schema)
    return start(timings_df, write_batch, f"{raw_laps_table.path}_checkpoint", options)
