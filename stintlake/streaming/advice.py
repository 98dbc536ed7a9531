"""Streaming job that maintains each driver's latest pit advice from the pit model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stintlake.operators.advice import advice_columns, get_pit_scores
from stintlake.sources.lake import Lake
from stintlake.sources.tables import Table
from stintlake.streaming.runner import StreamOptions, start_upsert_stream

DRIVER_KEY = ("race_id", "driver_id")
RACES_PER_PARTITION = 100_000


def get_latest_advice(prediction_log: DataFrame) -> DataFrame:
    """Return advice from each driver's latest live prediction in each race. Accepts batch or streaming input.

    Predictions are ordered by lap and then by time, so a late one for an earlier lap never replaces newer advice.
    """
    latest_prediction = F.max(
        F.struct(
            "lap_number", "predicted_at", "prediction_id", "predicted", "tire_compound"
        )
    )
    return (
        get_pit_scores(prediction_log)
        .filter(F.col("phase") == "live")
        .groupBy(*DRIVER_KEY)
        .agg(latest_prediction.alias("answer"), F.count("*").alias("answers_seen"))
        .select(*DRIVER_KEY, "answer.*", "answers_seen")
        .select(
            *DRIVER_KEY,
            "prediction_id",
            "lap_number",
            "answers_seen",
            *advice_columns(),
        )
    )


def get_advice_table(spark: SparkSession, output_folder: str) -> Table:
    """Return the pit advice table, which has one row per race and driver."""
    partition_exprs = {"races_from": f"race_id - pmod(race_id, {RACES_PER_PARTITION})"}
    return Table(
        spark, f"{output_folder}/pit_advice", DRIVER_KEY, folders=partition_exprs
    )


def start_pit_advice(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that upserts the latest advice into the table from :func:`get_advice_table`."""
    predictions_df = Lake(spark, feed_folder).read_stream(
        "prediction_log", options.files_per_batch
    )
    return start_upsert_stream(
        get_latest_advice(predictions_df),
        get_advice_table(spark, output_folder),
        options,
    )
