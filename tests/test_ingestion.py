"""Tests for ingesting landed files: reruns, revised files, directory sources and the weekly pipeline.

All documents are synthetic, and the malformed ones are intentionally invalid.
"""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stintlake.plans import ingestion, quality, weekly
from stintlake.plans.state_store import StateStore
from stintlake.queries import all_queries
from stintlake.sources import exports, history
from stintlake.sources.lake import Lake
from stintlake.sources.landing import open_landing
from stintlake.sources.tables import RaceTable, Table
from tests.building import (
    make_dataframe,
    landings,
    records,
    table,
    values,
    write_files,
    write_table,
)
from tests.comparison import assert_same_rows


def make_lap_document(*drivers):
    timings = [
        {"driverId": driver, "position": "1", "time": "1:30.000"} for driver in drivers
    ]
    return json.dumps(
        {
            "MRData": {
                "RaceTable": {
                    "Races": [{"Laps": [{"number": "1", "Timings": timings}]}]
                }
            }
        }
    )


LANDING_FILES = {
    "history/laps/2024/1.json": make_lap_document("ada", "bo"),
    "history/laps/2024/2.json": make_lap_document("ada")[:-5],
    "history/pit_stops/2024/1.json": json.dumps(
        {"PitStops": [{"driverId": "ada", "lap": "1", "duration": "99"}]}
    ),
    "history/drivers/2024.json": json.dumps(
        [{"driverId": "ada", "code": "ADA"}], indent=2
    ),
    "sessions/2024/1/R/laps.csv": "﻿LapNumber,Driver,Compound,LapTime\r\n1.0,ADA,SOFT,0 days 00:01:30\r\n\r\n2.0\r\n",
    "sessions/2024/1/R/telemetry_all.csv": "Time,Driver,Brake\n0.5,ADA,True\n0.5,BOB,False\n",
    "export/a+b c/laps_2022.csv": "season,lap\n2022,1\n2022,2\n",
    "export/a+b c/laps_2023.csv": 'lap,raceName,season\n1,"A ""B"", C",2023\n2,,2023\n3,,2023.0',
    "export/2/circuits.csv": "circuitId\n",
}


def make_landing_log(folder, files, earlier_files=()):
    """Write a landing log containing only ``files``, sequenced as if they landed after ``earlier_files``."""
    return write_table(
        folder, "raw_files", landings([*earlier_files, *files])[len(earlier_files) :]
    )


def list_data_files(folder):
    return {
        str(path.relative_to(folder))
        for path in folder.rglob("part-*")
        if "_writes" not in path.parts
    }


def test_weekly_run_builds_state_from_directory_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    landing_dir = write_files(tmp_path / "landing", LANDING_FILES)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(
            weekly, "report_slices", Mock(side_effect=RuntimeError("stopped"))
        )
        with pytest.raises(RuntimeError, match="stopped"):
            weekly.refresh_lake(spark, landing_dir, output_dir, "week-1")
    monkeypatch.setattr(
        ingestion,
        "ingest_history",
        Mock(side_effect=AssertionError("a finished stage ran again")),
    )
    report = weekly.refresh_lake(spark, landing_dir, output_dir, "week-1")

    assert report.status == 0
    assert [row.row_count for row in report.rows.collect()] == [3, 4, 5, 0, 2, 2]
    state_df = StateStore(spark, f"{output_dir}/features").read()
    assert values(state_df, "driver_id", "tire_compound", "pit_stop_flag") == [
        ("ada", "SOFT", 1),
        ("bo", None, 0),
    ]
    unreadable_df = Table(spark, f"{output_dir}/lake/unreadable_race_files").read()
    assert values(unreadable_df, "file_path") == ["history/laps/2024/2.json"]
    # A session lap with a null driver is reported as an error, but only errors in timed laps fail the run.
    assert (
        json.loads((tmp_path / "out/reports/anomaly_report.json").read_text())[
            "totals"
        ]["ERROR"]
        == 1
    )
    assert (
        json.loads((tmp_path / "out/reports/bias_report.json").read_text())["table"]
        == "laps_all"
    )


def test_null_driver_in_timed_laps_fails_weekly_run_after_writing_report(
    spark, tmp_path
):
    landing_dir = make_landing_log(
        tmp_path / "landing",
        [("history/laps/2024/1.json", make_lap_document("ada", None))],
    )
    report = weekly.refresh_lake(spark, landing_dir, str(tmp_path / "out"))
    assert report.status == 2
    assert [row[1:] for row in report.rows.collect()[3:]] == [
        ("failed", 1),
        ("skipped", None),
        ("skipped", None),
    ]
    assert (tmp_path / "out/reports/anomaly_report.json").exists()
    assert not (tmp_path / "out/features").exists()


def test_missing_or_empty_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No raw files"):
        weekly.refresh_lake(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingestion.convert_exports(
            spark, str(tmp_path / "absent"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_later_batch_overwrites_only_races_it_contains(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    first_batch = [
        (f"history/laps/2024/{round_number}.json", make_lap_document("ada", "bo"))
        for round_number in (1, 2, 3, 4)
    ]
    second_batch = [
        first_batch[0],
        ("history/laps/2024/2.json", make_lap_document("cy")),
        ("history/laps/2024/3.json", "<html>"),
    ]
    ingestion.ingest_history(
        spark, make_landing_log(tmp_path / "first", first_batch), lake_dir
    )
    summary_df = ingestion.ingest_history(
        spark, make_landing_log(tmp_path / "later", second_batch, first_batch), lake_dir
    )
    assert values(summary_df, "dataset", "files", "unreadable_files", "row_count") == [
        ("laps", 3, 1, 5)
    ]
    stored_laps = values(Lake(spark, lake_dir).read("laps_all"), "round", "driver_id")
    assert stored_laps == [(1, "ada"), (1, "bo"), (2, "cy"), (4, "ada"), (4, "bo")]


def test_dimension_upsert_keeps_latest_record_regardless_of_load_order(spark, tmp_path):
    def make_drivers_file(*entries):
        return "history/drivers/2024.json", json.dumps(
            [{"driverId": driver_id, "code": code} for driver_id, code in entries]
        )

    older, newer = landings(
        [
            make_drivers_file(("ada", "OLD"), ("bo", "BOB")),
            make_drivers_file(("ada", "ONE"), ("ada", "TWO")),
        ]
    )
    for name, landed_file in (("newer", newer), ("older", older)):
        landing_dir = write_table(tmp_path / name, "raw_files", [landed_file])
        dimensions = ingestion.upsert_dimensions(spark, landing_dir, str(tmp_path))
    assert values(dimensions["drivers"], "driver_id", "code") == [
        ("ada", "TWO"),
        ("bo", "BOB"),
    ]


def test_session_ingestion_overwrites_only_landed_sessions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    first_batch = [
        *LANDING_FILES.items(),
        *(
            (f"sessions/2024/1/{session_type}/laps.csv", "Driver\nOLD\n")
            for session_type in "QS"
        ),
    ]
    second_batch = [*LANDING_FILES.items(), ("sessions/2024/1/S/laps.csv", "")]
    ingestion.ingest_sessions(
        spark,
        make_landing_log(tmp_path / "first", first_batch),
        lake.folder,
        rounds_per_folder=1,
    )
    ingestion.ingest_sessions(
        spark,
        make_landing_log(tmp_path / "later", second_batch, first_batch),
        lake.folder,
        drivers=["ADA"],
    )
    laps = values(
        lake.read("session_laps"), "session_type", "lap_number", "driver", "lap_time"
    )
    assert laps == [
        ("Q", None, "OLD", None),
        ("R", 1, "ADA", 90.0),
        ("R", 2, None, None),
    ]
    assert values(lake.read("telemetry_all"), "driver", "lap_seconds", "brake") == [
        ("ADA", 0.5, True)
    ]
    assert list(tmp_path.glob("lake/session_laps/season=2024/rounds_from=1"))


def test_export_conversion_infers_narrowest_types_and_overwrites_on_rerun(
    spark, tmp_path
):
    content = "n,x,flag,Time,time,code,\n1,1,True,0 days 00:01:39.019000,a,1,\n-2,2.5,false,NaT,b,x,\n"
    files = [("export/1/lap_telemetry.csv", text) for text in ("old\n1\n", content)]
    ingestion.convert_exports(
        spark, make_landing_log(tmp_path / "first", files[:1]), str(tmp_path / "out")
    )
    for _ in range(2):
        (summary_row,) = ingestion.convert_exports(
            spark, make_landing_log(tmp_path / "both", files), f"{tmp_path}/out"
        ).collect()
    assert tuple(summary_row) == (
        "lap_telemetry",
        2,
        ",Time,code,flag,n,time,x",
        "Time",
        3,
    )
    assert Table(spark, f"{tmp_path}/out/lap_telemetry").version == 2
    converted_df = spark.read.parquet(f"{tmp_path}/out/lap_telemetry")
    assert converted_df.count() == 2
    assert dict(converted_df.dtypes) == {
        "unnamed": "string",
        "Time": "double",
        "code": "string",
        "flag": "boolean",
        "n": "bigint",
        "time_": "string",
        "x": "double",
    }


def test_directory_source_matches_landing_log_when_files_span_partitions(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    large_csv = (
        "\n﻿lap,season\n"[1:]
        + "".join(f"{lap},2021\n" for lap in range(300))
        + "lap,season\n"
    )
    files = {
        **LANDING_FILES,
        "export/3/laps_2021.csv": large_csv,
        "export/4/laps_2021.csv": "\n \nlap\nlap\n#1\n",
    }
    directory_df = exports.read_yearly_laps(
        open_landing(spark, write_files(tmp_path / "folder", files))
    )
    assert_same_rows(
        directory_df,
        exports.read_yearly_laps(
            open_landing(spark, make_landing_log(tmp_path / "log", files.items()))
        ),
    )
    assert directory_df.count() == 308
    assert values(directory_df.dropna(subset="race_name"), "batch", "race_name") == [
        ("a+b c", 'A "B", C')
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    landing_dir = make_landing_log(tmp_path / "landing", LANDING_FILES.items())
    lake_dir = str(tmp_path / "lake")
    laps_table = RaceTable(spark, f"{lake_dir}/laps_all")
    laps_table.overwrite(
        table("laps_all", "round driver_id", [(1, "old"), (2, "kept"), (2, "kept")])
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            "stintlake.sources.files.publish_json", Mock(side_effect=OSError("stopped"))
        )
        with pytest.raises(OSError, match="stopped"):
            ingestion.merge_landed_laps(spark, landing_dir, lake_dir)
    assert values(laps_table.read(), "driver_id") == ["kept", "kept", "old"]
    for _ in range(2):
        assert values(
            ingestion.merge_landed_laps(spark, landing_dir, lake_dir), "round", "origin"
        ) == [(1, "replaced")]
        assert values(laps_table.read(), "driver_id") == ["ada", "bo", "kept", "kept"]


def test_first_merge_bootstraps_from_plain_table_and_lake_reads_merged_table(
    spark, tmp_path
):
    lake_dir = write_table(
        tmp_path / "lake", "laps_all", records("round driver_id", [(7, "kept")])
    )
    summary_df = ingestion.merge_landed_laps(
        spark, make_landing_log(tmp_path / "landing", LANDING_FILES.items()), lake_dir
    )
    assert values(summary_df, "round", "origin") == [(1, "added")]
    assert values(Lake(spark, lake_dir).read("laps_all"), "driver_id") == [
        "ada",
        "bo",
        "kept",
    ]


def test_copied_training_store_is_readable_as_lake(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source_lake = Lake(spark, awkward_dir)
    monkeypatch.setattr(
        ingestion, "read_store_table", lambda session, url, name: source_lake.read(name)
    )
    assert (
        ingestion.copy_training_store(spark, "jdbc:example://store", str(tmp_path))[
            "races"
        ]
        == 15
    )
    assert_same_rows(
        Lake(spark, str(tmp_path)).read("lap_features"),
        source_lake.read("lap_features"),
    )


@pytest.mark.parametrize(
    "content",
    ['{"Laps":[]},"x":1', '"2024","round":"1"', "1,2", '1],"x":[2', "{} {}", "", " "],
)
def test_is_valid_json_requires_exactly_one_json_value(content):
    is_valid_df = make_dataframe(
        "content string", [(content,), (' {"Laps":[]} ',)]
    ).select(history.is_valid_json(F.col("content")))
    assert [row[0] for row in is_valid_df.collect()] == [False, True]


def test_zero_byte_file_in_directory_is_reported_as_unreadable(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "a folder",
        {"history/laps/2024/1.json": "", "history/laps/2024/2.json": "[]"},
    )
    assert values(
        all_queries()["unreadable_race_files"](spark, landing_dir), "round"
    ) == [1]


def test_incremental_post_race_runs_rewrite_only_changed_partitions_and_match_full_load(
    spark, tmp_path, monkeypatch
):
    def run_refresh(files, output_name="out"):
        return weekly.refresh_after_race(
            spark, write_files(tmp_path / "landing", files), str(tmp_path / output_name)
        )

    def refresh_and_get_rewritten_partitions(files):
        existing_files = list_data_files(tmp_path / "out")
        run_refresh(files)
        return {
            path.rsplit("/", 1)[0]
            for path in list_data_files(tmp_path / "out") - existing_files
        }

    run_refresh(
        {
            **LANDING_FILES,
            "sessions/2023/5/R/laps.csv": "Driver,LapNumber,Gap\nBOB,1,7\n",
        }
    )
    assert not refresh_and_get_rewritten_partitions({})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StateStore, "replace", Mock(side_effect=RuntimeError("stopped")))
        run_refresh({"history/laps/2023/5.json": make_lap_document("bo")})
    assert refresh_and_get_rewritten_partitions({}) == {
        "features/race_state/season=2023/rounds_from=0"
    }
    run_refresh(
        {"history/drivers/2023.json": json.dumps([{"driverId": "bo", "code": "BOB"}])}
    )
    later_files = {
        "sessions/2024/1/Q/laps.csv": "Driver,Gap\nADA,0 days 00:00:02\n",
        "history/laps/2024/1.json": "[]",
    }
    run_refresh(
        {**later_files, "sessions/2023/5/R/weather.csv": "Time,Rainfall\n0,True\n"}
    )

    run_refresh({}, "full")
    for table_path in ("lake/laps_all", "lake/session_laps", "features/race_state"):
        incremental_df, full_load_df = (
            Table(spark, f"{tmp_path}/{output_name}/{table_path}").read()
            for output_name in ("out", "full")
        )
        assert_same_rows(incremental_df.drop("load_no"), full_load_df.drop("load_no"))
    assert values(full_load_df, "race_id", "weather") == [("2023_5", "wet")]


def test_ingested_laps_keep_source_columns_and_are_enriched_with_as_of_weather_and_circuit(
    spark, tmp_path
):
    baseline_laps = "".join(f"CAR,{lap},90\n" for lap in range(1, 30))
    files = {
        **LANDING_FILES,
        "history/results/2024/1.json": json.dumps(
            {"Circuit": {"circuitId": "ring"}, "Results": [{"grid": "1"}]}
        ),
        "sessions/2024/1/R/weather.csv": "Time,TrackTemp,Rainfall\n100,31,False\n9,20,True\n100,30,True\nNaT,0,False\n",
        "sessions/2024/1/R/laps.csv": "Driver,LapNumber,LapTime,Time,TrackTemp,Rainfall,LapStartTime,TrackStatus\n"
        "ADA,1,90,,,,0 days 01:00:00,4\nADA,2,95\nADA,2,91\nBOB,1,900,5,hot,False\nBOB,,90,,25\n"
        + baseline_laps,
    }
    landing_dir = make_landing_log(tmp_path / "landing", files.items())
    output_dir = str(tmp_path / "out")
    weekly.refresh_lake(spark, landing_dir, output_dir)
    laps_df = (
        Lake(spark, f"{output_dir}/lake").read("session_laps").filter("driver != 'CAR'")
    )
    assert values(
        laps_df,
        "clock_s",
        "reading_s",
        "track_temp",
        "rainfall",
        "LapStartTime",
        "TrackStatus",
    ) == [
        (None, 9.0, 25.0, "true", None, None),
        (5.0, 9.0, None, "False", None, None),
        (90.0, 9.0, 20.0, "true", 3600.0, "4"),
        *[(181.0, 100.0, 31.0, "false", None, None)] * 2,
    ]
    state_df = StateStore(spark, f"{output_dir}/features").read()
    assert values(state_df, "driver_id", "weather", "track_temp") == [
        ("ada", "wet", 20.0),
        ("bo", "dry", None),
    ]
    outliers_df = all_queries()["lap_time_outliers"](spark, f"{output_dir}/lake")
    assert values(outliers_df, "circuit_id", "driver") == [("ring", "BOB")]
    slices = json.loads((tmp_path / "out/reports/bias_report.json").read_text())[
        "slices"
    ]
    assert {entry["slice"] for entry in slices if entry["row_count"]} >= {
        "wet",
        "permanent",
        "2014+ (hybrid)",
    }


def test_race_state_is_built_from_converted_exports(spark, tmp_path):
    files = {
        "export/1/laps_2024.csv": "driverId,time,season,round,lap\nada,1:30.5,2024,1.0,1\nbo,92,2024,1,1\nbo,9,,1,1\n",
        "export/2/laps_2024.csv": "lap,round,season,driverId,time\n1,1,2024,bo,1:31.000\n",
        "export/1/drivers.csv": "driverId,code\nada,ZZZ\nada,ADA\nada,\nbo,BOB\n",
        "export/1/pit_stops.csv": "season,round,driverId,lap\n2024,1,bo,1.0\n",
        "export/1/telemetry/laps_2024.csv": "season,round,Driver,LapNumber,Compound,Sector1Time,Rainfall\n"
        + "2024,1,ADA,1.0,WET,0 days 00:00:30.250000,True\n" * 2
        + "2024,1,BOB,1,SOFT,NaT,False\n2024,1,BOB,1,HARD,NaT,False\n",
    }
    state_df = ingestion.state_from_exports(
        spark, write_files(tmp_path / "landing", files), str(tmp_path / "out")
    )
    assert values(
        state_df,
        "driver_id",
        "gap_to_leader",
        "tire_compound",
        "sector1_time",
        "weather",
        "pit_stop_flag",
    ) == [
        ("ada", 0.0, "WET", 30.25, "wet", 0),
        ("bo", 0.5, None, None, "dry", 1),
    ]


def test_headerless_files_are_reported_and_skipped_when_table_exceeds_column_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_COLUMNS", 3)
    files = {
        "export/1/lap_times.csv": "lap,time\n1,90\n",
        "export/2/lap_times.csv": "2,91\n3,92\n",
    }
    landing_dir = make_landing_log(
        tmp_path / "landing", {**files, "export/1/circuits.csv": "2024\nring\n"}.items()
    )
    summary_df = ingestion.convert_exports(spark, landing_dir, str(tmp_path / "out"))
    assert values(summary_df, "column_names", "row_count") == [
        ("2024", 1),
        ("lap,time", 1),
    ]
    assert values(spark.read.json(f"{tmp_path}/out/headerless_files"), "file_path") == [
        "export/2/lap_times.csv"
    ]


def test_schema_drift_compares_each_file_with_previous_non_empty_schema_in_feed(
    spark, tmp_path
):
    contents = ["a,b\n1,2\n", None, '\r\n"b",a,\r\n', "a,B"]
    files = [
        (f"export/{batch}/drivers.csv", content)
        for batch, content in enumerate(contents)
    ]
    landing_dir = make_landing_log(
        tmp_path / "landing", [*files, ("sessions/2024/1/R/laps.csv", "c")]
    )
    changes_df = quality.report_schema_drift(spark, landing_dir, str(tmp_path / "out"))
    assert values(changes_df, "previous_file_id", "column_name", "change") == [
        (2, "B", "added"),
        (2, "b", "removed"),
    ]
    report = json.loads((tmp_path / "out/schema_drift_report.json").read_text())
    assert report == {"changes_per_feed": {"export/drivers": 2}}
