"""Tests for data quality rules, reports and quality gates, using tables with injected errors."""

import json
import re
from bisect import bisect_left, bisect_right
from math import nan

import pytest
from pyspark.sql import functions as F

from stintlake.operators import anomalies, bias, conform, monitoring, profiling, records
from stintlake.operators.expectations import (
    InRange,
    NotNull,
    OneOf,
    Positive,
    evaluate_rules,
)
from stintlake.plans import quality
from stintlake.queries import all_queries
from tests import building
from tests.building import NOON, make_dataframe, table, values, write_table
from tests.comparison import run_sql


def report(directory, name):
    return json.loads((directory / name).read_text())


def test_counts_violations_per_rule():
    df = make_dataframe(
        "speed double, tyre string, lap string",
        [
            (100.0, "SOFT", "1"),
            (500.0, "HYPERSOFT", "0"),
            (600.0, None, "-1"),
            (nan, "UNKNOWN", "five"),
        ],
    )
    rules = [
        InRange("speed", 0, 400),
        NotNull("speed"),
        OneOf("tyre", ["SOFT", "UNKNOWN"]),
        Positive("lap"),
    ]
    results_df = evaluate_rules(
        df,
        [*rules, InRange("tyre", 0, 1), Positive("absent"), InRange("speed", 100, 600)],
    )
    assert values(results_df, "passed", "failed_rows", "total_rows", by="rule_no") == [
        (False, 2, 3),
        (False, 1, 4),
        (False, 1, 3),
        (False, 2, 3),
        (False, 0, 0),
        (False, 0, 0),
        (True, 0, 3),
    ]


def test_missing_table_warns_but_unreadable_table_or_missing_column_is_critical(
    spark, tmp_path
):
    lake_dir = write_table(
        tmp_path,
        "pit_stops",
        building.records("driver_id duration", [("ada", "0.5"), ("bo", "25")]),
    )
    assert quality.run_validation(spark, lake_dir, f"{tmp_path}/out").status == 0
    totals = report(tmp_path, "out/validation_report.json")["totals"]
    assert totals == {"checks": 6, "passed": 1, "failed": 5, "critical": 0}

    # This file is corrupted on purpose.
    (tmp_path / "telemetry_all.parquet").write_text("not parquet")
    table("laps_all").drop("lap_time").write.parquet(f"{tmp_path}/laps_all.parquet")
    result = quality.run_validation(spark, lake_dir, f"{tmp_path}/out")
    assert result.status == 1
    assert values(
        result.rows.filter("critical AND NOT passed"), "dataset", "check_name"
    ) == [
        ("laps_all", "required_columns"),
        ("telemetry_all", "table_readable"),
    ]
    assert report(tmp_path, "out/statistics/pit_stops.json")["statistics"]["duration"][
        "top_values"
    ] == ["0.5", "25"]
    assert (
        report(tmp_path, "out/statistics/laps_all.json")["statistics"]["driver_id"][
            "completeness_pct"
        ]
        == 0
    )


def test_profile_overwrites_only_its_own_entry_and_is_numerically_stable(tmp_path):
    quality.write_profiles(
        {
            "kept": make_dataframe("x int", [(1,)]),
            "revised": make_dataframe("x int", [(1,)]),
        },
        str(tmp_path),
    )
    quality.write_profiles(
        {
            "revised": make_dataframe(
                "x double", [(1e12 + offset,) for offset in (1, 2, 3)]
            )
        },
        str(tmp_path),
    )
    updated_profile = report(tmp_path, "statistics/revised.json")
    assert (
        updated_profile["schema"],
        updated_profile["statistics"]["x"]["std_value"],
    ) == ({"x": "double"}, 1.0)
    assert report(tmp_path, "statistics/kept.json")["statistics"]["x"]["row_count"] == 1


def test_high_cardinality_profile_has_exact_median_and_materializes_few_rows(
    spark, monkeypatch
):
    materialized_counts = []
    monkeypatch.setattr(
        profiling,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or df,
    )
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "pow(id * 7919 % 200000, 2) AS x"
    )
    profile = profiling.profile_tables({"sensor": df}).first()
    assert profile.median_value == (99_999**2 + 100_000**2) / 2
    assert sum(materialized_counts) < 1000


def test_model_error_alert_thresholds_are_exclusive():
    predictions = [
        ("tire_degradation", race_id, error)
        for race_id, error in enumerate((60.0, -100.0, 101.0))
    ]
    predictions += [
        ("fuel_consumption", 0, 0.0),
        ("fuel_consumption", 0, 1.0),
        ("brake_bias", 0, 1.0),
        ("other", 0, 9.0),
    ]
    constants = {"actual": 0.0, "phase": "live", "predicted_at": NOON}
    alerts_df = monitoring.compute_error_alerts(
        table(
            "prediction_log", "model_name race_id predicted", predictions, **constants
        )
    )
    assert values(
        alerts_df.filter("scope = 'race'"), "level", by="model_name period"
    ) == [
        *("warning", "warning"),
        *("ok", "warning", "critical"),
    ]
    assert values(
        alerts_df.filter("scope = 'week' AND metric = 'mae'"), "period", "metric_value"
    ) == [("2024-03-04", 87.0)]


@pytest.mark.parametrize(
    ("durations", "status", "findings"), [(["25"], 0, 0), (["0.5", "2:00", "25"], 1, 2)]
)
def test_anomaly_report_sets_status_from_findings_and_skips_missing_tables(
    spark, tmp_path, durations, status, findings
):
    pit_stops = building.records(
        "duration", [(duration,) for duration in durations], driver_id="ada", lap=9
    )
    result = quality.report_anomalies(
        spark, write_table(tmp_path, "pit_stops", pit_stops), str(tmp_path)
    )
    assert result.status == status
    assert (
        values(result.rows, "min_value", "max_value", "detail")
        == [(0.5, 120.0, "2024_1 ada lap 9")] * findings
    )
    assert report(tmp_path, "anomaly_report.json")["totals"] == {
        "ERROR": 0,
        "WARNING": findings,
    }


def test_outlier_detection_requires_enough_laps_and_nonzero_variance_per_circuit():
    laps = (
        [("busy", 90.0)] * 49
        + [("busy", 9000.0), ("quiet", 90.0), ("quiet", 9000.0)]
        + [("flat", 90.1)] * 30
    )
    outliers_df = anomalies.find_outlier_laps(
        table("session_laps", "circuit_id lap_time", laps), deviations=0.5
    )
    assert values(outliers_df, "circuit_id", "lap_time") == [("busy", 9000.0)]


def test_bias_report_falls_back_to_race_results_and_skips_missing_dimensions(
    spark, tmp_path
):
    teams = [
        (2005, "{'constructorId': 'red_bull'}"),
        (2015, "{'constructorId': 'minardi', 'url': 'ferrari'}"),
    ]
    lake_dir = write_table(
        tmp_path,
        "race_results",
        building.records("season constructor", teams, circuit_id="Las Vegas"),
    )
    slices_df = quality.report_bias(
        spark, lake_dir, str(tmp_path), rules=bias.WORLD_CHAMPIONSHIP_RULES
    )
    assert {
        row.slice: row.representation_pct
        for row in slices_df.filter("dimension != 'era'").collect()
    } == {
        **{"top": 50.0, "mid": 0.0, "backmarker": 50.0},
        **{"street": 100.0, "mixed": 0.0, "permanent": 0.0},
    }
    findings = report(tmp_path, "bias_report.json")["findings"]
    assert {"dimension": "team_tier", "slice": "mid", "finding": "absent"} in findings
    assert {
        "dimension": "team_tier",
        "slice": "top",
        "finding": "high_missing",
    } in findings


def test_quality_score_at_threshold_gets_higher_grade():
    df = make_dataframe(
        "x double",
        [
            (1.0,),
            (1.0,),
            (nan,),
            (99.0,),
            *((float(number),) for number in range(2, 8)),
        ],
    )
    assert tuple(profiling.score_table_quality(df, {"x": (0, 10)}).first()) == (
        1,
        90.0,
        90.0,
        90.0,
        90.0,
        "high",
    )


def test_quality_scoring_repartitions_by_table_size_before_aggregating(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(conform, "CELLS_PER_TASK", 10)
    profiling.score_table_quality(
        spark.range(5000).selectExpr("id % 7 AS lap", "id / 2 AS x"), {}
    ).explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert (
        re.match(r"\(.*, 1000\)", pre_shuffle)
        and "Aggregate" in post_shuffle
        and "Aggregate" not in pre_shuffle
    )


def test_validation_splits_valid_and_invalid_records_and_writes_report(spark, tmp_path):
    rows = [(1, 2024, "ring"), *((race_id, 2030, None) for race_id in range(2, 14))]
    races_df = table(
        "races", "race_id year circuit_id", rows, race_name=" ", race_date="2024-03-10"
    )
    results_df = quality.validate_records(
        races_df.withColumnRenamed("url", "extra"), records.race_schema(), str(tmp_path)
    )
    assert values(results_df, "is_valid", by="race_id") == [True] + [False] * 12
    assert "extra" not in spark.read.parquet(f"{tmp_path}/valid").columns
    summary = report(tmp_path, "report.json")
    assert (summary["total"], summary["invalid"], summary["valid_share"]) == (
        13,
        12,
        1 / 13,
    )
    assert summary["sample_errors"] == [
        {"race_id": race_id, "errors": "year,circuit_id"} for race_id in range(2, 12)
    ]
    with pytest.raises(ValueError, match="race_date"):
        records.with_validation_errors(
            races_df.drop("race_date"), records.race_schema()
        )


def test_sanitize_applies_rules_in_order_and_counts_duplicates(tmp_path):
    df = make_dataframe(
        "name string, x double",
        [(None, nan), (" ", None), ("a\t", 1.0), (" a", 1.0), ("a", 1.0), ("A", 1.0)],
    )
    assert values(quality.sanitize_table(df, str(tmp_path)), "name", "x") == [
        (None, None),
        ("A", 1.0),
        ("a", 1.0),
    ]
    assert report(tmp_path, "report.json") == {"rows": 3, "duplicates_removed": 2}


def test_sanitize_keeps_partition_size_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(conform, "CELLS_PER_TASK", 400)
    for num_rows in (2000, 8000):
        zero_expr = "double(if(id % 2 = 0, '0.0', '-0.0')) AS x"
        df = spark.range(num_rows).selectExpr(
            "id DIV 2 AS lap", zero_expr, "(id % 2 - 0.5D) * 0D AS signed_zero"
        )
        partition_sizes_df = (
            conform.sanitize(df).groupBy(F.spark_partition_id()).count()
        )
        assert tuple(
            partition_sizes_df.agg(F.sum("count"), F.max("count") <= 200).first()
        ) == (num_rows // 2, True)


@pytest.mark.parametrize(("min_races", "status"), [(15, 0), (16, 1)])
def test_readiness_manifest_is_written_only_when_checks_pass(
    spark, awkward_dir, tmp_path, min_races, status
):
    assert (
        quality.check_readiness(spark, awkward_dir, str(tmp_path), min_races).status
        == status
    )
    assert (tmp_path / "readiness.json").exists() == (status == 0)


def assert_near_quantiles(estimates, quantiles, sorted_values, rank_error):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + rank_error) * len(sorted_values) + 1
        assert upper_rank >= (quantile - rank_error) * len(sorted_values) - 1


@pytest.mark.parametrize("lake", ["sample_dir", "awkward_dir"])
class TestSketchesStayWithinTheirError:
    @pytest.fixture
    def data_dir(self, request, lake):
        return request.getfixturevalue(lake)

    def test_telemetry_profile(self, spark, data_dir):
        exact = run_sql(
            data_dir,
            """SELECT season, channel, list(reading ORDER BY reading) AS readings
               FROM telemetry_all UNPIVOT (reading FOR channel IN (speed, throttle, rpm, distance))
               WHERE season IS NOT NULL AND isfinite(reading) GROUP BY ALL ORDER BY season, channel""",
        )
        approx_rows = (
            all_queries()["approx_telemetry_profile"](spark, data_dir)
            .orderBy("season", "channel")
            .collect()
        )
        for row, (season, channel, readings) in zip(
            approx_rows, map(dict.values, exact.to_pylist()), strict=True
        ):
            assert row[:5] == (
                season,
                channel,
                len(readings),
                readings[0],
                readings[-1],
            )
            assert row.distinct_values == pytest.approx(
                len(set(readings)), rel=0.05, abs=2
            )
            assert_near_quantiles(
                (row.p05, row.p50, row.p95), (0.05, 0.5, 0.95), readings, 0.005
            )

    def test_latency_percentiles(self, spark, data_dir):
        exact = run_sql(
            data_dir,
            """SELECT model_name, date_trunc('week', predicted_at)::DATE, list(latency_ms ORDER BY latency_ms)
               FROM prediction_log WHERE phase = 'live' AND latency_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
        )
        weekly_df = all_queries()["approx_latency_percentiles"](
            spark, data_dir
        ).orderBy("model_name", "week_start")
        for row, (model, week, latencies) in zip(
            weekly_df.collect(), map(dict.values, exact.to_pylist()), strict=True
        ):
            assert row[:5] == (
                model,
                week,
                len(latencies),
                sum(ms >= 500 for ms in latencies),
                latencies[-1],
            )
            assert_near_quantiles(row[5:], (0.5, 0.95, 0.99), latencies, 0.002)

    def test_style_bands(self, spark, data_dir):
        rows = all_queries()["approx_style_bands"](spark, data_dir).collect()
        ((low, high),) = {(row.low_cut, row.high_cut) for row in rows}
        assert len(rows) == all_queries()["clean_laps"](spark, data_dir).count()
        assert_near_quantiles(
            (low, high), (0.33, 0.66), sorted(row.mean_throttle for row in rows), 0.001
        )
        assert all(
            row.driving_style
            == 1 - (row.mean_throttle < low) + (row.mean_throttle > high)
            for row in rows
        )
