"""Jobs that write the feature tables used for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.numbers import integer_divide
from stintlake.functions.racing import RACE_LAP_KEY
from stintlake.models.tasks import LAP_TABLE, RESULT_TABLE, TASKS
from stintlake.operators import strategy_features
from stintlake.operators.behaviour import driver_profiles
from stintlake.operators.catalog import build_race_catalog
from stintlake.operators.conform import require_unique
from stintlake.operators.lap_training import training_laps
from stintlake.operators.result_training import training_results
from stintlake.operators.splits import with_shards
from stintlake.operators.telemetry import lap_summaries
from stintlake.plans.state_store import build_lake_state
from stintlake.session import map_concurrently
from stintlake.sources import files
from stintlake.sources.lake import Lake
from stintlake.sources.tables import RaceTable, Table
from stintlake.sources.workspace import (
    materialize,
    create_small_dataframe,
    write_parquet,
)

NUM_SHARDS = 4
RACES_PER_MANIFEST_LINE = 10_000

_TASK_SCHEMA = """task string, feature_table string, target string, features string,
    row_count bigint, labelled_rows bigint, seasons string"""


def build_lap_summaries(
    spark: SparkSession, lake_folder: str, output_folder: str
) -> DataFrame:
    """Write per-lap telemetry statistics and return the saved table."""
    summaries_df = lap_summaries(Lake(spark, lake_folder).read("telemetry_all"))
    return RaceTable(spark, f"{output_folder}/lap_summaries").overwrite(summaries_df)


def build_driver_profiles(
    spark: SparkSession, lake_folder: str, output_folder: str
) -> DataFrame:
    """Write each driver's behaviour profile as JSON and return the saved table."""
    lake = Lake(spark, lake_folder)
    profiles_df = driver_profiles(lake.read("session_laps"), lake.read("telemetry_all"))
    return Table(
        spark, f"{output_folder}/driver_profiles", file_format="json"
    ).overwrite(profiles_df)


def build_lap_table(
    spark: SparkSession, lake_folder: str, output_folder: str
) -> DataFrame:
    """Write the lap feature table. Duplicate lap keys fail the job and leave the previous version in place."""
    lake = Lake(spark, lake_folder)
    laps_df = training_laps(lake.read("session_laps"), lake.read("telemetry_all"))
    table = Table(spark, f"{output_folder}/{LAP_TABLE}")
    return table.overwrite(
        laps_df, check=lambda written_df: require_unique(written_df, RACE_LAP_KEY)
    )


def build_result_table(
    spark: SparkSession, lake_folder: str, output_folder: str
) -> DataFrame:
    """Write the result feature table and return the saved table."""
    results_df = training_results(Lake(spark, lake_folder).read("race_results"))
    return Table(spark, f"{output_folder}/{RESULT_TABLE}").overwrite(results_df)


def _describe_table(table_name: str, df: DataFrame) -> dict:
    labels = [task.label for task in TASKS.values() if task.table == table_name]
    row_count, seasons, *label_counts = df.agg(
        F.count("*"), F.sort_array(F.collect_set("season")), *map(F.count, labels)
    ).first()
    labelled_rows = dict(zip(labels, label_counts))
    return {
        "rows": row_count,
        "columns": df.columns,
        "seasons": seasons,
        "labelled_rows": labelled_rows,
    }


def preprocess(spark: SparkSession, lake_folder: str, output_folder: str) -> DataFrame:
    """Write both feature tables and ``metadata.json``; return one row describing each learning task."""
    builders = {LAP_TABLE: build_lap_table, RESULT_TABLE: build_result_table}
    descriptions = map_concurrently(
        spark,
        lambda name: _describe_table(
            name, builders[name](spark, lake_folder, output_folder)
        ),
        builders,
    )
    table_metadata = dict(zip(builders, descriptions))
    task_metadata = {
        name: {
            "feature_table": task.table,
            "target": task.label,
            "features": task.features,
        }
        for name, task in TASKS.items()
    }
    files.write_json(
        spark,
        f"{output_folder}/metadata.json",
        {"tables": table_metadata, "tasks": task_metadata},
    )
    summary_rows = (
        {
            **task_metadata[name],
            "task": name,
            "features": ",".join(task.features),
            "row_count": table_metadata[task.table]["rows"],
            "labelled_rows": table_metadata[task.table]["labelled_rows"][task.label],
            "seasons": ",".join(map(str, table_metadata[task.table]["seasons"])),
        }
        for name, task in TASKS.items()
    )
    return create_small_dataframe(spark, summary_rows, _TASK_SCHEMA)


def load_strategy_laps(lake: Lake) -> DataFrame:
    """Load the training store's laps with race details, deltas and compound indicators."""
    return strategy_features.build_strategy_laps(
        strategy_features.join_laps_with_races(
            lake.read("lap_features"), lake.read("races")
        )
    )


def load_state_laps(lake: Lake) -> DataFrame:
    """Load the lake's race state with race details, as an alternative to the training store's laps and races."""
    races_df = build_race_catalog(
        lake.read("laps_all"), lake.read_or_empty("race_results")
    )
    return strategy_features.store_laps_from_state(build_lake_state(lake), races_df)


def build_strategy_features(
    spark: SparkSession, lake_folder: str, output_folder: str, from_lake: bool = False
) -> dict:
    """Write laps, degradation curves and undercut windows to a new version folder, and return its manifest.

    Laps come from the training store, or from the lake's race state if ``from_lake`` is set. The manifest lists
    each table's ``path`` and ``rows``. It is written last, so its presence marks the version as complete.
    """
    lake = Lake(spark, lake_folder)
    version_folder = files.create_version_folder(spark, output_folder)
    laps_df = (
        strategy_features.build_strategy_laps(load_state_laps(lake))
        if from_lake
        else load_strategy_laps(lake)
    )
    laps_df = write_parquet(laps_df, f"{version_folder}/laps")
    builders = {
        "degradation_curves": strategy_features.wear_curves,
        "undercut_windows": strategy_features.undercuts,
    }

    def write_table(name: str) -> dict:
        df = (
            write_parquet(builders[name](laps_df), f"{version_folder}/{name}")
            if name in builders
            else laps_df
        )
        return {"path": f"{version_folder}/{name}", "rows": df.count()}

    table_names = ["laps", *builders]
    manifest = {
        "version": version_folder.rsplit("/", 1)[-1],
        "tables": dict(
            zip(table_names, map_concurrently(spark, write_table, table_names))
        ),
    }
    files.publish_json(spark, f"{version_folder}/manifest.json", manifest)
    return manifest


def _build_shard_manifests(races_df: DataFrame, laps_folder: str) -> DataFrame:
    """Build each shard's manifest, paginating its race ids across JSON lines to limit line length."""
    totals_df = races_df.groupBy("shard").agg(
        F.count("*").alias("race_count"), F.sum("lap_rows").alias("row_count")
    )
    page = integer_divide(F.col("race_order") - 1, RACES_PER_MANIFEST_LINE).alias(
        "page"
    )
    race_ids = F.sort_array(F.collect_list(F.struct("race_order", "race_id")))[
        "race_id"
    ].alias("race_ids")
    # The totals have only one row per shard, so they are safe to broadcast.
    pages_df = (
        races_df.groupBy("shard", page)
        .agg(race_ids)
        .join(F.broadcast(totals_df), "shard")
    )
    return pages_df.withColumn(
        "path", F.concat(F.lit(f"{laps_folder}/shard="), F.col("shard").cast("string"))
    )


def export_shards(
    spark: SparkSession, lake_folder: str, output_folder: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Write the laps to a new version folder in equal, chronological shards of races, each with a manifest.

    Returns one row per race with its shard, its exported lap count and the totals from its shard's manifest.
    """
    lake = Lake(spark, lake_folder)
    races_df = materialize(
        with_shards(
            lake.read("races").select("race_id", "year", "round", "circuit_id"), shards
        )
    )
    version_folder = files.create_version_folder(spark, output_folder)
    sharded_laps_df = lake.read("lap_features").join(
        races_df.select("race_id", "year", "circuit_id", "shard"), "race_id"
    )
    exported_df = write_parquet(sharded_laps_df, f"{version_folder}/laps", "shard")
    lap_counts_df = exported_df.groupBy("race_id", "shard").agg(
        F.count("*").alias("lap_rows")
    )
    race_summary_df = materialize(
        races_df.join(lap_counts_df, ["race_id", "shard"], "left").fillna(
            0, ["lap_rows"]
        )
    )
    manifests_df = _build_shard_manifests(race_summary_df, f"{version_folder}/laps")
    manifests_df.write.partitionBy("shard").json(f"{version_folder}/manifests")
    manifests_by_shard = spark.read.json(
        f"{version_folder}/manifests", manifests_df.schema
    ).groupBy("shard")
    totals_df = manifests_by_shard.agg(
        F.max("race_count").alias("shard_races"), F.max("row_count").alias("shard_rows")
    )
    return race_summary_df.join(F.broadcast(totals_df), "shard").select(
        "race_id", "year", "round", "shard", "lap_rows", "shard_races", "shard_rows"
    )
