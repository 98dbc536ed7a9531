"""Streaming jobs that validate live telemetry messages and maintain per-lap features from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stintlake.functions.racing import split_race_id
from stintlake.operators import records
from stintlake.sources import files
from stintlake.sources.lake import Lake
from stintlake.sources.schemas import TABLE_SCHEMAS
from stintlake.sources.tables import RaceTable, Table, partition_by_day
from stintlake.sources.workspace import create_small_dataframe
from stintlake.streaming.runner import StreamOptions, merge_partial_aggregates, start

LIVE_LAP_KEY = ("race_id", "driver_id", "lap")
# Season and round are derived from the race ID and determine the lap's partition.
_STORED_LAP_KEY = (*LIVE_LAP_KEY, "season", "round")


def create_empty_message_batch(spark: SparkSession) -> DataFrame:
    """Create an empty batch of validated messages, used to derive the output table schemas."""
    return records.with_validation_errors(
        create_small_dataframe(spark, [], TABLE_SCHEMAS["live_telemetry"]),
        records.message_schema(),
    )


def start_message_stream(
    spark: SparkSession,
    feed_folder: str,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Pass each batch's deduplicated messages, with their ``errors``, to ``write_batch``, which must be idempotent.

    The query is stateless. Duplicates within a batch are dropped before the shuffle, and the remaining messages
    are anti-joined against a table of seen IDs, stored in ``folder`` with the checkpoint. Duplicates are exact
    copies, so only the partitions for the batch's publish dates are read, however late it arrives.
    """
    seen_ids_table = Table(
        spark, f"{folder}/seen_messages", folders=partition_by_day("published_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if seen_ids_table.has_batch(batch_id):
            return
        deduplicated_df = batch_df.dropDuplicates(["message_id"])
        if seen_ids_table.exists():
            deduplicated_df = deduplicated_df.join(
                seen_ids_table.read_near(batch_df), "message_id", "left_anti"
            )
        validated_df = records.with_validation_errors(
            deduplicated_df, records.message_schema()
        ).persist()
        try:
            write_batch(validated_df, batch_id)
            seen_ids_table.append(
                validated_df.select("message_id", "published_at"), batch_id
            )
        finally:
            validated_df.unpersist()

    telemetry_df = Lake(spark, feed_folder).read_stream(
        "live_telemetry", options.files_per_batch
    )
    return start(telemetry_df, process_batch, f"{folder}/checkpoint", options)


def get_message_tables(spark: SparkSession, output_folder: str) -> tuple[Table, Table]:
    """Return the valid and quarantined message tables."""
    table_names = "valid_messages", "quarantined_messages"
    return tuple(
        Table(
            spark, f"{output_folder}/{name}", folders=partition_by_day("published_at")
        )
        for name in table_names
    )


def message_totals(spark: SparkSession, output_folder: str) -> dict[str, int]:
    """Return the running counts of ``valid`` messages, ``invalid`` messages and ``batches`` ingested."""
    latest_totals = files.read_latest_json(spark, f"{output_folder}/message_totals")
    return latest_totals or {"valid": 0, "invalid": 0, "batches": 0}


def _update_totals(batch: DataFrame, batch_id: int, output_folder: str) -> None:
    """Add a batch's counts to the running totals, skipping replayed batches."""
    totals = message_totals(batch.sparkSession, output_folder)
    if batch_id >= totals["batches"]:
        counts = dict(batch.groupBy("is_valid").count().collect())
        valid_count = totals["valid"] + counts.get(True, 0)
        invalid_count = totals["invalid"] + counts.get(False, 0)
        updated_totals = {
            "valid": valid_count,
            "invalid": invalid_count,
            "batches": batch_id + 1,
        }
        files.publish_next_json(
            batch.sparkSession, f"{output_folder}/message_totals", updated_totals
        )


def start_message_ingest(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that appends valid messages, quarantines invalid ones with their errors, and counts both."""
    schema = records.message_schema()
    tables = get_message_tables(spark, output_folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for table, df in zip(tables, records.split_valid_invalid(batch, schema)):
            table.append(df, batch_id)
        _update_totals(batch, batch_id, output_folder)

    for table, df in zip(
        tables, records.split_valid_invalid(create_empty_message_batch(spark), schema)
    ):
        table.create(df.schema)
    return start_message_stream(
        spark, feed_folder, f"{output_folder}/message_progress", write_batch, options
    )


def lap_features(messages: DataFrame) -> DataFrame:
    """Compute per-lap throttle, brake and speed statistics from the valid messages."""
    brake = F.col("brake").cast("double")
    laps_df = (
        messages.filter("is_valid")
        .groupBy(*LIVE_LAP_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.min("sampled_at").alias("first_sample_at"),
            F.max("sampled_at").alias("last_sample_at"),
            F.avg("throttle").alias("mean_throttle"),
            F.stddev_samp("throttle").alias("std_throttle"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            F.avg(brake).alias("mean_brake"),
            F.stddev_samp(brake).alias("std_brake"),
            F.count_if("brake").alias("brake_count"),
        )
    )
    race_columns = (expr.alias(name) for name, expr in split_race_id("race_id").items())
    return laps_df.select(
        *LIVE_LAP_KEY, *race_columns, *laps_df.columns[len(LIVE_LAP_KEY) :]
    )


def _merge_lap_features(parts: DataFrame) -> DataFrame:
    """Merge two sets of partial :func:`lap_features` aggregates. Each set must have at most one row per lap."""
    sample_count = F.sum("samples")

    def merge_mean(name: str) -> Column:
        return (F.sum(F.col("samples") * F.col(f"mean_{name}")) / sample_count).alias(
            f"mean_{name}"
        )

    def merge_stddev(name: str) -> Column:
        ss_within = F.sum((F.col("samples") - 1) * F.zeroifnull(f"std_{name}") ** 2)
        ss_between = (
            (F.max(f"mean_{name}") - F.min(f"mean_{name}")) ** 2
            * F.min("samples")
            * F.max("samples")
            / sample_count
        )
        return F.sqrt(F.try_divide(ss_within + ss_between, sample_count - 1)).alias(
            f"std_{name}"
        )

    return parts.groupBy(*_STORED_LAP_KEY).agg(
        sample_count.alias("samples"),
        F.min("first_sample_at").alias("first_sample_at"),
        F.max("last_sample_at").alias("last_sample_at"),
        *(
            merge_mean("throttle"),
            merge_stddev("throttle"),
            merge_mean("speed"),
            F.max("max_speed").alias("max_speed"),
        ),
        *(
            merge_mean("brake"),
            merge_stddev("brake"),
            F.sum("brake_count").alias("brake_count"),
        ),
    )


def get_lap_feature_table(spark: SparkSession, output_folder: str) -> Table:
    """Return the lap feature table, which has one row per live lap."""
    return RaceTable(spark, f"{output_folder}/live_laps", _STORED_LAP_KEY)


def start_lap_features(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that updates the table from :func:`get_lap_feature_table`. Late messages update their laps."""
    table = get_lap_feature_table(spark, output_folder)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            table, lap_features(messages), LIVE_LAP_KEY, _merge_lap_features, batch_id
        )

    table.create(lap_features(create_empty_message_batch(spark)).schema)
    return start_message_stream(
        spark, feed_folder, f"{table.path}_progress", write_batch, options
    )
