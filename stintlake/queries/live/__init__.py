"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlake.operators import records
from stintlake.operators.race_state import STATE_COLUMNS
from stintlake.plans.state_store import StateStore
from stintlake.sources.workspace import generate_output_path
from stintlake.streaming import advice, health, latency, race_state, telemetry


def live_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated live messages with their validation status and failed columns."""
    output_dir = generate_output_path(spark, "messages")
    telemetry.start_message_ingest(spark, data_dir, output_dir).awaitTermination()
    valid_table, quarantine_table = telemetry.get_message_tables(spark, output_dir)
    return records.verdicts(valid_table.read(), quarantine_table.read(), "message_id")


def live_lap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-lap throttle, brake and speed features from the live feed."""
    output_dir = generate_output_path(spark, "live-laps")
    telemetry.start_lap_features(spark, data_dir, output_dir).awaitTermination()
    return telemetry.get_lap_feature_table(spark, output_dir).read()


def live_pit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current pit recommendation for each driver."""
    output_dir = generate_output_path(spark, "advice")
    advice.start_pit_advice(spark, data_dir, output_dir).awaitTermination()
    return advice.get_advice_table(spark, output_dir).read()


def live_race_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race state maintained from the stream of lap timings and their corrections."""
    output_dir = generate_output_path(spark, "live-state")
    race_state.start_race_state(spark, data_dir, output_dir).awaitTermination()
    return StateStore(spark, output_dir).read().select(*STATE_COLUMNS)


def stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live feed's lag, throughput and error rate per minute."""
    output_dir = generate_output_path(spark, "health")
    health.start_health_monitor(
        spark, data_dir, output_dir, rules=()
    ).awaitTermination()
    return (
        health.get_health_table(spark, output_dir).read().select(*health.HEALTH_COLUMNS)
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the live feed's lag or error rate exceeded its threshold long enough to alert."""
    output_dir = generate_output_path(spark, "alerts")
    health.start_health_monitor(spark, data_dir, output_dir).awaitTermination()
    return health.get_alert_table(spark, output_dir).read()


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive minutes with high prediction latency and whether it lasted long enough to alert."""
    output_dir = generate_output_path(spark, "latency")
    latency.start_latency_monitor(spark, data_dir, output_dir).awaitTermination()
    return latency.get_latency_alert_table(spark, output_dir).read()
