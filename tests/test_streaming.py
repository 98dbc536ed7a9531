"""Tests that streaming results match batch results regardless of arrival order, crashes and restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stintlake.operators import records
from stintlake.operators.race_state import STATE_COLUMNS
from stintlake.plans.ledger import LOAD_NO_COLUMN
from stintlake.plans.state_store import StateStore
from stintlake.queries import load_sql_definitions
from stintlake.sources.lake import Lake
from stintlake.sources.tables import RaceTable
from stintlake.streaming import advice, health, latency, race_state, runner, telemetry
from stintlake.streaming.runner import StreamOptions
from tests import building
from tests.building import NOON, values, write_table
from tests.comparison import assert_same_rows, run_sql

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1, state_partitions=2)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table as three interleaved micro-batches, crashing after the second is written but before it commits."""

    def start_with_crash(stream_df, write_batch, *args):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

        return original_start(stream_df, write_then_crash, *args)

    def run(start_stream, table_name):
        source_dir = tmp_path / "feed"
        output_dir = str(tmp_path / "out")
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet").to_pylist()
        for static_table in ("pit_stops", "session_laps", "drivers"):
            write_table(
                source_dir,
                static_table,
                pq.read_table(f"{awkward_dir}/{static_table}.parquet").to_pylist(),
            )
        for part in (0, 1):
            write_table(source_dir, table_name, rows[part::3], part)
        with monkeypatch.context() as patch:
            for module in (runner, telemetry, latency, race_state):
                patch.setattr(module, "start", start_with_crash)
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_stream(
                    spark, str(source_dir), output_dir, ONE_FILE_PER_BATCH
                ).awaitTermination()
        write_table(source_dir, table_name, rows[2::3], 2)
        start_stream(
            spark, str(source_dir), output_dir, ONE_FILE_PER_BATCH
        ).awaitTermination()
        return output_dir

    original_start = runner.start
    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda query_name: run_sql(awkward_dir, load_sql_definitions()[query_name])


def test_messages_are_stored_and_counted_exactly_once(spark, replay, expected):
    output_dir = replay(telemetry.start_message_ingest, "live_telemetry")
    valid_df, quarantine_df = (
        table.read() for table in telemetry.get_message_tables(spark, output_dir)
    )
    assert_same_rows(
        records.verdicts(valid_df, quarantine_df, "message_id"),
        expected("live_telemetry_ingest"),
    )
    totals = {"valid": valid_df.count(), "invalid": quarantine_df.count(), "batches": 3}
    assert telemetry.message_totals(spark, output_dir) == totals


def test_late_messages_update_lap_features(spark, replay, expected):
    output_dir = replay(telemetry.start_lap_features, "live_telemetry")
    assert_same_rows(
        telemetry.get_lap_feature_table(spark, output_dir).read(),
        expected("live_lap_features"),
    )


def test_late_messages_update_health_metrics_and_alerts(spark, replay, expected):
    output_dir = replay(health.start_health_monitor, "live_telemetry")
    health_df = (
        health.get_health_table(spark, output_dir).read().select(*health.HEALTH_COLUMNS)
    )
    assert_same_rows(health_df, expected("stream_health"))
    assert_same_rows(
        health.get_alert_table(spark, output_dir).read(), expected("stream_alerts")
    )


def test_late_prediction_for_earlier_lap_does_not_overwrite_recommendation(
    spark, replay, expected
):
    output_dir = replay(advice.start_pit_advice, "prediction_log")
    assert_same_rows(
        advice.get_advice_table(spark, output_dir).read(),
        expected("live_pit_recommendations"),
    )


def test_corrections_update_race_state_and_laps_are_ingested_exactly_once(
    spark, awkward_dir, replay, expected
):
    output_dir = replay(race_state.start_race_state, "laps_all")
    assert_same_rows(
        StateStore(spark, output_dir).read().select(*STATE_COLUMNS),
        expected("race_state_vectors"),
    )
    assert_same_rows(
        race_state.received_laps(spark, output_dir).read(),
        Lake(spark, awkward_dir).read("laps_all"),
    )


def test_micro_batch_rewrites_only_affected_races(spark, tmp_path):
    for part, rounds in enumerate([(1, 2, 3), (1, 3)]):
        laps = building.records(
            "round", [(round_no,) for round_no in rounds], driver_id="ada", lap=part + 1
        )
        source_dir = write_table(tmp_path / "feed", "laps_all", laps, part)
        race_state.start_race_state(spark, source_dir, str(tmp_path)).awaitTermination()
    state_df = StateStore(spark, str(tmp_path)).read()
    # Load numbers start at 2 because the first write created the empty table.
    assert values(state_df, "round", LOAD_NO_COLUMN) == [
        (1, 3),
        (1, 3),
        (2, 2),
        (3, 3),
        (3, 3),
    ]


def test_race_state_streams_from_table_written_by_batch_jobs(spark, tmp_path):
    laps_table = RaceTable(spark, f"{tmp_path}/lake/laps_all")
    for round_no in (1, 2):
        laps_table.replace(
            building.table("laps_all", "round driver_id lap", [(round_no, "ada", 1)])
        )
        race_state.start_race_state(
            spark, f"{tmp_path}/lake", f"{tmp_path}/out"
        ).awaitTermination()
    assert values(StateStore(spark, f"{tmp_path}/out").read(), "race_id") == [
        "2024_1",
        "2024_2",
    ]


def test_ingest_deduplicates_and_keeps_late_messages_without_stateful_operators(
    spark, tmp_path
):
    for part, messages in enumerate(
        [[(1, 0)] * 5000 + [(2, 90)], [(2, 90), (1, 0), (3, 0), (4, -400)]]
    ):
        rows = [
            {"message_id": message_id, "published_at": NOON + timedelta(days=day)}
            for message_id, day in messages
        ]
        source_dir = write_table(tmp_path / "feed", "live_telemetry", rows, part)
        query = telemetry.start_message_ingest(spark, source_dir, str(tmp_path))
        query.awaitTermination()
    assert values(
        telemetry.get_message_tables(spark, str(tmp_path))[1].read(), "message_id"
    ) == [1, 2, 3, 4]
    assert telemetry.message_totals(spark, str(tmp_path)) == {
        "valid": 0,
        "invalid": 4,
        "batches": 2,
    }
    assert not query.lastProgress["stateOperators"]


def test_stream_state_uses_session_shuffle_partitions(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "3"})
    query = advice.start_pit_advice(spark, awkward_dir, str(tmp_path))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3


def test_late_requests_can_clear_and_trigger_latency_alerts(spark, tmp_path):
    batches = [[(0, 900), (1, 900), (2, 900)], [(1, 200)] * 99 + [(3, 5001)]]
    for part, requests in enumerate(batches):
        timestamped_requests = [
            (NOON + timedelta(minutes=minute), latency_ms)
            for minute, latency_ms in requests
        ]
        rows = building.records(
            "predicted_at latency_ms", timestamped_requests, phase="live"
        )
        source_dir = write_table(tmp_path / "feed", "prediction_log", rows, part)
        latency.start_latency_monitor(
            spark, source_dir, str(tmp_path)
        ).awaitTermination()
    alerts_df = (
        latency.get_latency_alert_table(spark, str(tmp_path))
        .read()
        .filter("rule_name IN ('max_log', 'p99_rollback')")
    )
    assert values(alerts_df, "rule_name", "minutes", "peak_ms", "fired") == [
        ("max_log", 1, 5001, True),
        ("p99_rollback", 1, 900, False),
        ("p99_rollback", 2, 5001, True),
    ]


def test_latency_alerts_count_each_request_once_across_restart(spark, replay, expected):
    output_dir = replay(latency.start_latency_monitor, "prediction_log")
    assert_same_rows(
        latency.get_latency_alert_table(spark, output_dir).read(),
        expected("latency_alerts"),
    )


def test_tables_are_readable_before_first_batch_and_spark_config_does_not_leak(
    spark, tmp_path
):
    Path(tmp_path, "live_telemetry.parquet").mkdir()
    health.start_health_monitor(spark, str(tmp_path), str(tmp_path)).awaitTermination()
    assert health.get_alert_table(spark, str(tmp_path)).read().isEmpty()
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_SETTINGS)
