"""Helpers for starting streaming queries that write each micro-batch to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stintlake.session import changed_settings
from stintlake.sources.tables import Table

# Default to RocksDB to keep streaming state on disk rather than on the heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a streaming query.

    With a trigger ``interval`` such as ``"10 seconds"``, the query keeps running. Without one, it processes the
    available data and stops.

    ``state_partitions`` defaults to the session's shuffle partition count. The value is fixed in the checkpoint
    when the query first starts.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


def _get_stream_settings(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    """Return the Spark settings that a streaming query should inherit from the session at startup."""
    settings = {
        name: spark.conf.get(name, default)
        for name, default in STATE_STORE_SETTINGS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings


def start(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_folder: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query. A batch may be replayed after a failure, so ``write_batch`` must be idempotent."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = rows.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_folder
    )
    with _stream_start_lock, changed_settings(
        rows.sparkSession, _get_stream_settings(rows.sparkSession, options)
    ):
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


def start_upsert_stream(
    aggregate_df: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table`` by its key, replacing only the rows that each batch changed."""
    table.create(aggregate_df.schema)
    return start(
        aggregate_df,
        lambda updates_df, _: table.replace(updates_df),
        f"{table.path}_checkpoint",
        options,
        "update",
    )


def merge_partial_aggregates(
    table: Table,
    partial_df: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge one batch's partial aggregates into ``table`` exactly once, so that no other state is needed.

    ``merge_fn`` receives the union of the new rows and the existing rows with the same keys.
    """
    if not table.has_batch(batch_id):
        existing_df = table.read_near(partial_df).join(
            partial_df, list(key), "left_semi"
        )
        table.replace(merge_fn(partial_df.unionByName(existing_df)), batch=batch_id)
