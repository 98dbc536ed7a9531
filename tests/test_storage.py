"""Tests for table storage, the lake reader and the shared checkpoint directory."""

from itertools import count
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stintlake.sources import files, workspace
from stintlake.sources.database import read_store_table
from stintlake.sources.lake import Lake
from stintlake.sources.tables import RaceTable, Table
from tests.building import make_dataframe, table, values, write_files


def laps(*rows):
    return make_dataframe("season bigint, round bigint, note string", rows)


def get_data_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture
def stored(spark, tmp_path):
    race_table = RaceTable(spark, str(tmp_path / "laps"), rounds_per_folder=10)
    race_table.overwrite(
        laps(
            (2023, 1, "a"),
            (2024, 1, "b"),
            (2024, 1, "b"),
            (2024, 2, "c"),
            (2024, 15, "d"),
        )
    )
    return race_table


def test_replace_upserts_whole_races_without_rewriting_other_partitions(spark, stored):
    other_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(stored.path).items()
        if "2024/rounds_from=0" not in str(path)
    }
    stored.replace(laps((2024, 1, "new"), (2025, -3, "added")))
    stored.replace(laps((2024, 1, "newer")))
    assert values(stored.read(), "note") == ["a", "added", "c", "d", "newer"]
    assert values(stored.read_race(2025, -3), "note") == ["added"]
    assert (
        len(other_mtimes) == 2
        and other_mtimes.items() <= get_data_file_mtimes(stored.path).items()
    )


def test_plain_parquet_readers_see_only_current_rows(spark, stored):
    stored.overwrite(laps((2024, 1, "a"), (2024, 2, "b")))
    stored.replace(laps((2024, 2, "c")))
    assert values(spark.read.parquet(stored.path), "note") == ["a", "c"]
    assert duckdb.sql(
        f"SELECT note FROM '{stored.path}/**/*.parquet' ORDER BY note"
    ).fetchall() == [("a",), ("c",)]
    assert "Join" not in stored.read()._jdf.queryExecution().executedPlan().toString()


def test_replace_with_explicit_keys_can_delete_race(stored):
    stored.replace(laps(), keys=laps((2024, 1, None)))
    assert values(stored.read(), "note") == ["a", "c", "d"]


def test_replace_matches_null_keys(spark, tmp_path):
    notes_table = Table(
        spark, f"{tmp_path}/notes", ["season"], "json", {"decade": "season div 10"}
    )
    for note in ("first", "second"):
        notes_table.replace(laps((None, 1, note)))
    assert values(notes_table.read(), "note") == ["second"]


def test_race_and_season_reads_prune_other_partitions(stored):
    # Corrupt the other partitions' files so that the read fails if it opens any of them.
    for path in get_data_file_mtimes(stored.path):
        if "rounds_from=10" not in str(path) and "season=2023" not in str(path):
            path.write_bytes(b"not parquet")
    assert values(stored.read_race(2024, 15), "note") == ["d"]
    assert values(stored.read_seasons([2023, 1999]), "note") == ["a"]


def test_failed_write_leaves_table_unchanged(stored):
    with pytest.raises(PySparkException):
        stored.replace(
            laps((2024, 1, "x"))
            .repartition(2)
            .withColumn("note", F.raise_error("lost").cast("string"))
        )
    with pytest.raises(ValueError, match="rejected"):
        stored.overwrite(
            laps((2024, 1, "x")), check=Mock(side_effect=ValueError("rejected"))
        )
    assert values(stored.read(), "note") == ["a", "b", "b", "c", "d"]
    stored.replace(laps((2024, 1, "retried")))
    assert values(stored.read(), "note") == ["a", "c", "d", "retried"]


@pytest.mark.parametrize("moves_done", range(5))
def test_write_interrupted_during_file_moves_is_completed_on_next_access(
    stored, monkeypatch, moves_done
):
    original_move, call_counter = files.move, count()

    def failing_move(*args):
        if next(call_counter) == moves_done:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", failing_move)
        stored.replace(laps((2023, 1, "x"), (2024, 1, "y")))
    assert values(stored.read(), "note") == ["c", "d", "x", "y"]


def test_append_is_idempotent_per_batch_even_after_compaction(spark, tmp_path):
    log_table = Table(spark, f"{tmp_path}/log")
    log_table.create(laps().schema)
    assert log_table.read().isEmpty()
    for batch_id in (0, 0, 1):
        log_table.append(laps((2024, batch_id, "x")), batch_id)
    log_table.rewrite(log_table.read())
    log_table.append(laps((2024, 1, "x")), 1)
    assert values(log_table.read(), "round") == [0, 1]


def test_compaction_preserves_rows_and_partitioning_and_retains_old_files(
    spark, stored, tmp_path
):
    original_files = {path.name for path in get_data_file_mtimes(stored.path)}
    stored.replace(laps((2024, 1, "new")))
    Table(spark, stored.path).rewrite(stored.read())
    assert values(stored.read_race(2024, 1), "note") == ["new"]
    assert (
        Path(stored.read_race(2024, 15).inputFiles()[0]).parent.name == "rounds_from=10"
    )
    assert original_files <= {
        path.name
        for directory in stored.unused_folders()
        for path in get_data_file_mtimes(directory)
    }


def test_schema_evolution_allows_added_and_omitted_columns(stored):
    stored.replace(laps((2023, 1, "x")).withColumnRenamed("note", "extra"))
    assert values(stored.read().filter("round != 2"), "note", "extra")[:2] == [
        (None, "x"),
        ("b", None),
    ]


def test_write_fails_if_concurrent_write_commits_first(stored):
    with pytest.raises(FileExistsError):
        stored.overwrite(
            laps((2024, 1, "slow")),
            check=lambda _: stored.overwrite(laps((2024, 1, "quick"))),
        )
    assert values(stored.read(), "note") == ["quick"]


def test_invalid_table_operations_raise(spark, stored, tmp_path):
    with pytest.raises(ValueError, match="don't fit"):
        stored.replace(laps().withColumn("note", F.lit(1)))
    with pytest.raises(ValueError, match="no key"):
        Table(spark, str(tmp_path / "keyless")).replace(laps())
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()
    with pytest.raises(FileExistsError, match="not written as a table"):
        Table(
            spark, write_files(tmp_path / "own", {"letter.txt": "keep me"})
        ).overwrite(laps())


def test_lake_reads_written_table_with_declared_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    Table(spark, f"{tmp_path}/pit_stops").overwrite(laps((2024, 1, "extra")))
    assert values(lake.read("pit_stops"), "note", "duration") == [("extra", None)]
    assert lake.read_as_stored("pit_stops").columns == ["season", "round", "note"]
    assert not lake.has("drivers") and lake.read_or_empty("drivers").isEmpty()


def test_lake_read_conforms_to_declared_schema_and_requires_key_columns(
    spark, tmp_path
):
    schema = "season string, round double, driverId string, lap double, time double"
    source_df = make_dataframe(schema, [("2024.0", 3.0, "a", 1.5, 9.5)])
    source_df.write.parquet(f"{tmp_path}/laps_all.parquet")
    assert tuple(Lake(spark, str(tmp_path)).read("laps_all").first()) == (
        2024,
        3,
        "a",
        None,
        None,
        "9.5",
    )
    Table(spark, f"{tmp_path}/laps_all").overwrite(source_df.drop("round"))
    with pytest.raises(ValueError, match="no column for round"):
        Lake(spark, str(tmp_path)).read("laps_all")


def test_versioned_json_documents_are_append_only(spark, tmp_path):
    assert files.read_latest_json(spark, str(tmp_path)) is None
    for version in range(1, 19):
        files.publish_next_json(spark, str(tmp_path), {"é": version})
        assert files.read_latest_json(spark, str(tmp_path)) == {"é": version}
    with pytest.raises(FileExistsError):
        files.publish_json(spark, f"{tmp_path}/10.json", {})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = workspace.materialize(laps((2024, 1, "x")).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(session)


def test_local_session_gets_default_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.side_effect": [None, "chosen"],
        }
    )
    session.sparkContext.master = "local[2]"
    assert workspace.get_shared_root(session) == "chosen"
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_jdbc_read_is_partitioned_by_race_id_range():
    session = Mock()
    races_df = table("races", "race_id year", [(5, 2024)])
    jdbc_typed_df = races_df.withColumn("year", F.col("year").cast("int"))
    session.read.jdbc.side_effect = [
        make_dataframe("a int, b int", [(5, 90)]),
        jdbc_typed_df,
    ]
    # The JDBC URL is a placeholder; no connection is opened.
    result_df = read_store_table(
        session, "jdbc:example://store", "races", connections=4
    )
    assert session.read.jdbc.call_args.args[1:] == ("races", "race_id", 5, 91, 4)
    assert result_df.dtypes == races_df.dtypes
