"""Tests for telemetry interpolation, lap and result features, encodings and splits on handcrafted data."""

import json
from collections import Counter
from math import nan, sqrt
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stintlake.functions.racing import STORE_LAP_KEY
from stintlake.operators import encoding, lap_training, splits, telemetry
from stintlake.plans import feature_tables
from stintlake.queries import lap_features, training_data
from stintlake.sources.tables import Table
from tests.building import make_dataframe, records, table, values, write_table
from tests.comparison import assert_same_rows


def samples(columns, rows):
    return table("telemetry_all", columns, rows, driver="ADA", lap_number=1)


def test_interpolates_only_short_interior_dropouts_even_across_time_buckets():
    readings = [
        (299.0, None),
        (299.8, 10.0),
        (299.8, 30.0),
        (300.0, nan),
        (300.6, 60.0),
        (301.0, None),
        (301.6, 0.0),
    ]
    interpolated_df = telemetry.interpolate_dropouts(
        samples("lap_seconds throttle", readings)
    )
    assert values(interpolated_df, "throttle", "throttle_filled", by="lap_seconds") == [
        (None, False),
        (20.0, False),
        (pytest.approx(30.0), True),
        (60.0, False),
        (None, False),
        (0.0, False),
    ]


def test_counts_control_changes_across_time_buckets_without_readings():
    readings = [
        (1.0, True, 3),
        (1.0, False, 2),
        (2.0, False, 3),
        (700.0, None, None),
        (1400.0, True, 4),
    ]
    changes_df = telemetry.count_control_changes(
        samples("lap_seconds brake n_gear", readings * 2)
    )
    assert values(changes_df, "brake_steps", "n_gear_steps") == [(2, 2)]


def test_lap_targets_are_computed_over_valid_laps():
    rows = [
        ("ADA", 1, 90.0, 1),
        ("ADA", 2, 97.0, 1),
        ("ADA", 3, 91.0, 2),
        ("BOB", 1, 91.0, 1),
        ("BOB", 3, 92.5, 1),
    ]
    laps_df = table(
        "session_laps",
        "driver lap_number lap_time stint",
        rows,
        tyre_life=1,
        compound="soft",
    )
    telemetry_df = table(
        "telemetry_all", "driver lap_number", [row[:2] for row in rows], throttle=70.0
    )
    valid_laps_df = lap_training.build_valid_laps(laps_df, telemetry_df)
    features_df = lap_training.with_race_features(valid_laps_df)
    assert values(
        features_df,
        "position",
        "lap_time_delta",
        "laps_to_pit",
        "gap_ahead",
        by="driver lap_number",
    ) == [
        (1, 0.0, 2, 1.0),
        (1, 5.0, 1, 1.0),
        (2, -5.0, 0, 1.0),
        (2, 0.0, 2, 1.0),
        (1, 1.5, 0, 1.5),
    ]


def test_track_order_is_unaffected_by_missing_telemetry_or_missing_laps():
    lap_times = {
        "ADA": (90.0, 90.0, 90.0),
        "BOB": (91.0, 91.0, 91.0),
        "CYD": (95.0, None, 95.0),
    }
    rows = [
        (driver, lap, time)
        for driver, driver_times in lap_times.items()
        for lap, time in enumerate(driver_times, start=1)
        if time
    ]
    laps_df = table(
        "session_laps",
        "driver lap_number lap_time",
        rows * 2,
        tyre_life=1,
        compound="soft",
    )
    telemetry_keys = [row[:2] for row in rows if row[:2] != ("ADA", 2)]
    valid_laps_df = lap_training.build_valid_laps(
        laps_df,
        table("telemetry_all", "driver lap_number", telemetry_keys, throttle=70.0),
    )
    features_df = lap_training.with_race_features(
        valid_laps_df, lap_training.compute_track_order(laps_df)
    )
    assert values(features_df, "position", by="driver lap_number") == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
    ]
    assert values(features_df.filter("driver = 'CYD'"), "cum_time_ms") == [
        95_000,
        280_500,
    ]


def test_build_lap_table_rejects_conflicting_duplicate_laps(spark, tmp_path):
    lap_key = {"driver": "ADA", "lap_number": 1}
    write_table(tmp_path, "telemetry_all", records("throttle", [(50.0,)], **lap_key))
    write_table(
        tmp_path,
        "session_laps",
        records(
            "lap_time", [(90.0,), (91.0,)], tyre_life=1, compound="SOFT", **lap_key
        ),
    )
    with pytest.raises(ValueError, match="more than once"):
        feature_tables.build_lap_table(spark, str(tmp_path), str(tmp_path))
    assert not Table(spark, f"{tmp_path}/lap_training_table").exists()


def test_distributed_and_in_memory_label_encoding_produce_same_codes(many_partitions):
    labels_df = make_dataframe(
        "a string, b string",
        [(f"é{i % 40}", None if i % 3 else "x") for i in range(90)],
    )
    codes_df = encoding.fit_label_codes(labels_df, ["a", "b"], max_in_memory=5)
    assert_same_rows(codes_df, encoding.fit_label_codes(labels_df, ["a", "b"]))
    test_df = make_dataframe("a string", [(None,), ("x",), ("é0",), ("é10",)])
    assert values(
        encoding.with_label_code(test_df, codes_df, "a", "code"), "code", by="a"
    ) == [-1, -1, 0, 2]


def test_one_hot_encode_uses_given_vocabulary():
    tyres_df = make_dataframe("tyre string", [("SOFT",), ("C.5",), (None,)])
    encoded_df = encoding.one_hot_encode(tyres_df, "tyre", ["C.5", "SOFT", "WET"])
    assert encoded_df.columns == ["tyre", "tyre_C.5", "tyre_SOFT", "tyre_WET"]
    assert [row[1:] for row in encoded_df.orderBy("tyre").collect()] == [
        (0, 0, 0),
        (1, 0, 0),
        (0, 1, 0),
    ]


def test_one_hot_compound_sets_only_the_matching_indicator(spark, awkward_dir):
    laps = lap_features.one_hot_compound(spark, awkward_dir).collect()
    compounds = sorted({lap.compound for lap in laps} - {None})
    assert {"option", "intermediate"} <= set(compounds)
    for lap in laps:
        indicators = {
            name: value
            for name, value in lap.asDict().items()
            if name.startswith("compound_")
        }
        assert indicators == {
            name: int(name == f"compound_{lap.compound}") for name in indicators
        }
        assert lap.hot_index == (compounds.index(lap.compound) if lap.compound else -1)


def test_compound_encoding_handles_high_cardinality(spark):
    encoded_df = lap_training.with_compound_encoding(
        spark.range(3000).selectExpr("string(id) AS compound")
    )
    assert encoded_df.select("hot_index").distinct().count() == 3000


def test_scaler_handles_constant_and_missing_columns(spark):
    train_df = spark.range(0, 999, numPartitions=7).select(
        F.lit(0.1).alias("constant"), F.col("id").alias("x")
    )
    scaler = encoding.Scaler.fit(train_df, ["constant", "x", "absent"])
    test_df = make_dataframe("constant double, x bigint", [(2.1, None)])
    assert list(
        test_df.select(*scaler.scores(test_df).values()).first()
    ) == pytest.approx([2.0, 0.0, 0.0])


@pytest.mark.parametrize(
    ("races", "shards", "sizes"),
    [(41, 4, [11, 10, 10, 10]), (40, 4, [10] * 4), (3, 10, [1] * 3)],
)
def test_shards_are_contiguous_with_remainder_assigned_to_first_shards(
    many_partitions, races, shards, sizes
):
    races_df = table("races", "race_id year", [(-i, 1950 + i) for i in range(races)])
    expected = [shard for shard, size in enumerate(sizes) for _ in range(size)]
    assert values(splits.with_shards(races_df, shards), "shard", by="year") == expected


def test_export_writes_manifests_only_for_shards_with_races(spark, tmp_path):
    write_table(tmp_path, "races", records("race_id year", [(7, 2020), (5, 2021)]))
    data_dir = write_table(
        tmp_path,
        "lap_features",
        records("race_id lap_number", [(7, 1), (7, 2), (9, 1)]),
    )
    feature_tables.export_shards(spark, data_dir, str(tmp_path / "out"))
    manifests = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("out/v1/manifests/*/*.json"))
    ]
    assert [
        (manifest["race_ids"], manifest["row_count"]) for manifest in manifests
    ] == [([7], 2), ([5], 0)]
    assert (
        values(spark.read.parquet(manifests[0]["path"]), "race_id", "year")
        == [(7, 2020)] * 2
    )


def test_each_feature_build_creates_new_version_with_correct_row_counts(
    spark, awkward_dir, tmp_path
):
    manifests = [
        feature_tables.build_strategy_features(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    ]
    assert [manifest["version"] for manifest in manifests] == ["v1", "v2"]
    assert json.loads((tmp_path / "v1/manifest.json").read_text()) == manifests[0]
    for entry in manifests[0]["tables"].values():
        assert spark.read.parquet(entry["path"]).count() == entry["rows"]


def test_metadata_lists_only_written_columns(spark, awkward_dir, tmp_path):
    feature_tables.preprocess(spark, awkward_dir, str(tmp_path))
    metadata = json.loads((tmp_path / "metadata.json").read_text())
    assert len(metadata["tasks"]) == 7
    for task in metadata["tasks"].values():
        written_columns = (
            Table(spark, f"{tmp_path}/{task['feature_table']}").read().columns
        )
        assert {task["target"], *task["features"]} <= set(written_columns)
        assert metadata["tables"][task["feature_table"]]["columns"] == written_columns


@pytest.mark.parametrize(
    ("query", "slack"),
    [
        (training_data.random_split, lambda size: 2 * sqrt(size) + 1),
        (training_data.stratified_split, lambda size: 1),
    ],
)
def test_random_splits_match_target_fractions_per_circuit_type(
    spark, sample_dir, query, slack
):
    rows = query(spark, sample_dir).collect()
    stratum_sizes = Counter(row.circuit_type for row in rows)
    split_counts = Counter((row.circuit_type, row.split) for row in rows)
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == training_data.lap_race_extract(spark, sample_dir).count()
    )
    for circuit_type, size in stratum_sizes.items():
        for split, fraction in {"train": 0.7, "validation": 0.1, "test": 0.2}.items():
            assert abs(split_counts[circuit_type, split] - fraction * size) <= slack(
                size
            )
    mean_lap_numbers = [
        fmean(row.lap_number for row in rows if row.split == split)
        for split in ("train", "test")
    ]
    assert mean_lap_numbers[0] == pytest.approx(mean_lap_numbers[1], abs=1.5)


def test_hashed_split_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    laps_df = training_data.lap_race_extract(spark, awkward_dir)

    def assign_splits(df, seed):
        return values(
            df.withColumn("split", splits.hashed_split(STORE_LAP_KEY, seed)),
            "split",
            by=" ".join(STORE_LAP_KEY),
        )

    assert (
        assign_splits(laps_df, 42)
        == assign_splits(laps_df.repartition(5), 42)
        != assign_splits(laps_df, 43)
    )
