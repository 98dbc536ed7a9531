"""Jobs that incrementally load landed files into lake tables, parsing and rewriting only what has changed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.columns import column, total
from stintlake.functions.racing import RACE_KEY, SESSION_KEY
from stintlake.functions.times import duration_to_seconds
from stintlake.operators.weather import with_circuit, with_weather
from stintlake.plans.ledger import (
    LOAD_UNIT_KEYS,
    IngestionLedger,
    get_latest_load_numbers,
    find_races_loaded_since,
)
from stintlake.plans.state_store import StateStore, make_race_filter
from stintlake.session import map_concurrently, run_concurrently
from stintlake.sources import exports, history, sessions
from stintlake.sources.database import read_store_table
from stintlake.sources.lake import Lake
from stintlake.sources.landing import LANDING_COLUMNS, Landing, open_landing
from stintlake.sources.tables import ROUNDS_PER_PARTITION, RaceTable, Table
from stintlake.sources.workspace import materialize, create_small_dataframe

# Maps each session dataset to its lake table and the duration column summed in its load summary.
SESSION_TABLES = {
    "laps": ("landed_session_laps", "lap_time"),
    "telemetry": ("telemetry_all", "lap_seconds"),
    "weather": ("weather", "session_seconds"),
}

STORE_TABLES = ("races", "lap_features")

_CONVERSION_SCHEMA = """table_name string, row_count bigint, column_names string, duration_columns string,
    null_cells bigint"""


def _listing_fingerprint() -> Column:
    """Return an aggregate hash that changes whenever a landed file is added to or removed from a listing."""
    return F.bit_xor(F.xxhash64(*LANDING_COLUMNS))


def _file_path_table(lake: Lake, name: str) -> Table:
    return Table(lake.spark, f"{lake.folder}/{name}", ["file_path"], "json")


def parse_race_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    datasets: Iterable[str] = tuple(history.RACE_DATASETS),
) -> DataFrame:
    """Parse the current race documents once, record the unreadable paths, and return all documents."""
    return _parse_race_files(
        open_landing(spark, input_folder), Lake(spark, output_folder), datasets
    )


def _parse_race_files(
    landing: Landing, lake: Lake, datasets: Iterable[str]
) -> DataFrame:
    documents_df = materialize(history.read_race_documents(landing, datasets))
    _file_path_table(lake, "unreadable_race_files").replace(
        history.find_unreadable_paths(documents_df), keys=documents_df
    )
    return documents_df


def _with_code_version(drivers: DataFrame, table: Table) -> DataFrame:
    """Add the table version in which each driver's code last changed, since their race state depends on the code."""
    if table.exists():
        previous_df = table.read().select(
            F.struct("driver_id", "code").alias("coded"), "code_version"
        )
        drivers = drivers.join(
            previous_df, F.struct("driver_id", "code") == F.col("coded"), "left"
        ).drop("coded")
        return drivers.fillna({"code_version": table.version + 1})
    return drivers.withColumn("code_version", F.lit(1))


def load_dimensions(landing: Landing, lake: Lake) -> dict[str, DataFrame]:
    """Upsert the seasons, circuits and drivers dimension tables, and return them by name.

    An existing record is replaced only by one that landed later, so batches can be loaded in any order.
    """
    tables = {
        name: Table(lake.spark, f"{lake.folder}/{name}", [key])
        for name, key in history.DIMENSION_KEYS.items()
    }
    fingerprint = (
        landing.listing(history.DIMENSION_FILE_PATTERN)
        .agg(_listing_fingerprint())
        .first()[0]
        or 0
    )
    stale_dimensions = [
        name
        for name, table in tables.items()
        if table.notes.get("landings") != fingerprint
    ]

    def upsert(dimension: str) -> None:
        table = tables[dimension]
        records_df = history.extract_dimension_records(documents_df, dimension)
        if table.exists():
            records_df = records_df.union(table.read().select(*records_df.columns))
        latest_df = history.get_latest_records(
            records_df, history.DIMENSION_KEYS[dimension]
        )
        table.overwrite(
            (
                _with_code_version(latest_df, table)
                if dimension == "drivers"
                else latest_df
            ),
            landings=fingerprint,
        )

    if stale_dimensions:
        documents_df = materialize(history.read_dimension_documents(landing))
        _file_path_table(lake, "unreadable_dimension_files").overwrite(
            history.find_unreadable_paths(documents_df)
        )
        map_concurrently(lake.spark, upsert, stale_dimensions)
    return {name: table.read() for name, table in tables.items()}


def upsert_dimensions(
    spark: SparkSession, input_folder: str, lake_folder: str
) -> dict[str, DataFrame]:
    """Run :func:`load_dimensions` from ``input_folder`` into ``lake_folder``."""
    return load_dimensions(open_landing(spark, input_folder), Lake(spark, lake_folder))


def _load_race_files(landing: Landing, lake: Lake) -> None:
    ledger = IngestionLedger(lake, "history")
    batch = ledger.due(landing, history.list_race_files(landing))

    def load_dataset(dataset: str) -> None:
        table = RaceTable(
            lake.spark, f"{lake.folder}/{history.RACE_DATASETS[dataset].table}"
        )
        table.replace(
            history.race_rows(documents_df, dataset),
            keys=batch.files.filter(F.col("dataset") == dataset),
        )

    if datasets := batch.datasets if ledger.exists() else history.RACE_DATASETS:
        documents_df = _parse_race_files(batch.landing, lake, history.RACE_DATASETS)
        map_concurrently(lake.spark, load_dataset, datasets)
        ledger.record(
            documents_df.select(*LOAD_UNIT_KEYS, *LANDING_COLUMNS, "readable")
        )


def load_history(landing: Landing, lake: Lake) -> None:
    """Load new race documents and update the dimension tables."""
    run_concurrently(
        lake.spark,
        lambda: _load_race_files(landing, lake),
        lambda: load_dimensions(landing, lake),
    )


def read_history_row_keys(lake: Lake) -> DataFrame:
    """Return the race key and ``dataset`` of every stored row of the history feed."""
    dataset_dfs = (
        Table(lake.spark, f"{lake.folder}/{dataset.table}")
        .read()
        .select(*RACE_KEY, F.lit(name).alias("dataset"))
        for name, dataset in history.RACE_DATASETS.items()
    )
    return reduce(DataFrame.union, dataset_dfs)


def ingest_history(
    spark: SparkSession, input_folder: str, lake_folder: str
) -> DataFrame:
    """Load results, laps, pit stops, qualifying and the dimensions; return file and row counts per season.

    Each race that has a file is overwritten with the rows of its current file, or left empty if that file
    is unreadable. Races without a file are unchanged.
    """
    landing = open_landing(spark, input_folder)
    lake = Lake(spark, lake_folder)
    load_history(landing, lake)
    group_keys = ["season", "dataset"]
    current_files_df = (
        IngestionLedger(lake, "history")
        .read()
        .join(history.list_race_files(landing), "file_path", "left_semi")
    )
    file_counts_df = current_files_df.groupBy(*group_keys).agg(
        F.count("*").alias("files"),
        F.count_if(~F.col("readable")).alias("unreadable_files"),
    )
    row_counts_df = (
        read_history_row_keys(lake)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"))
    )
    return file_counts_df.join(row_counts_df, group_keys, "left").fillna(
        0, ["row_count"]
    )


def _migrate_duration_columns(table: Table, rows: DataFrame) -> None:
    """Convert the table's string columns to seconds where the incoming ``rows`` now type them as durations."""
    existing_df = table.read()
    string_columns = {name for name, dtype in existing_df.dtypes if dtype == "string"}
    if duration_columns := [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" and name in string_columns
    ]:
        table.rewrite(
            existing_df.withColumns(
                {name: duration_to_seconds(name) for name in duration_columns}
            )
        )


def load_sessions(
    landing: Landing,
    lake: Lake,
    drivers: Iterable[str] | None = None,
    rounds_per_folder: int = ROUNDS_PER_PARTITION,
) -> None:
    """Load new session files, keeping all their columns. Call :func:`refresh_session_laps` afterwards."""
    ledger = IngestionLedger(lake, "sessions")
    batch = ledger.due(landing, sessions.list_session_files(landing))

    def load_dataset(dataset: str) -> None:
        table = RaceTable(
            lake.spark,
            f"{lake.folder}/{SESSION_TABLES[dataset][0]}",
            SESSION_KEY,
            rounds_per_folder,
        )
        duration_columns = (
            [name for name, dtype in table.read().dtypes if dtype == "double"]
            if table.exists()
            else []
        )
        df = sessions.parse_session_rows(
            blocks_df, dataset, undeclared_columns[dataset], duration_columns
        )
        if drivers is not None and dataset == "telemetry":
            df = df.filter(F.col("driver").isin(list(drivers)))
        if table.exists():
            _migrate_duration_columns(table, df)
        table.replace(df, keys=batch.files.filter(F.col("dataset") == dataset))

    if datasets := batch.datasets if ledger.exists() else SESSION_TABLES:
        blocks_df = sessions.read_session_blocks(batch.landing)
        undeclared_columns = sessions.find_undeclared_columns(blocks_df)
        map_concurrently(lake.spark, load_dataset, datasets)
        ledger.record(batch.files)


def refresh_session_laps(
    lake: Lake, rounds_per_folder: int = ROUNDS_PER_PARTITION
) -> Table:
    """Refresh and return ``session_laps``, the landed laps enriched with weather and circuit.

    Only races with newly loaded laps, weather or results are recomputed.
    """
    table = RaceTable(
        lake.spark, f"{lake.folder}/session_laps", RACE_KEY, rounds_per_folder
    )
    latest_loads = get_latest_load_numbers(lake)
    processed_loads = table.notes.get("loads")
    changed_races_df = (
        find_races_loaded_since(lake, processed_loads, ["laps", "weather", "results"])
        if processed_loads
        else None
    )
    if filter_races := (
        make_race_filter(changed_races_df) if processed_loads else lambda rows: rows
    ):
        laps_table, weather_table = (
            Table(lake.spark, f"{lake.folder}/{SESSION_TABLES[name][0]}")
            for name in ("laps", "weather")
        )
        enriched_df = with_weather(
            filter_races(laps_table.read()), filter_races(weather_table.read())
        )
        enriched_df = with_circuit(
            enriched_df, filter_races(lake.read_or_empty("race_results"))
        )
        if processed_loads:
            _migrate_duration_columns(table, enriched_df)
        table.replace(enriched_df, changed_races_df, loads=latest_loads)
    return table


def read_session_durations(lake: Lake) -> DataFrame:
    """Return the session key, ``dataset`` and main duration (``seconds``) of every stored row of the sessions feed."""
    dataset_dfs = (
        Table(lake.spark, f"{lake.folder}/{name}")
        .read()
        .select(*SESSION_KEY, F.lit(dataset), duration_column)
        for dataset, (name, duration_column) in SESSION_TABLES.items()
    )
    return reduce(DataFrame.union, dataset_dfs).toDF(*SESSION_KEY, "dataset", "seconds")


def ingest_sessions(
    spark: SparkSession,
    input_folder: str,
    lake_folder: str,
    drivers: Iterable[str] | None = None,
    rounds_per_folder: int = ROUNDS_PER_PARTITION,
) -> DataFrame:
    """Load session laps, telemetry and weather; return row counts and total durations per session.

    A landed session replaces that session's existing rows. ``drivers`` filters the telemetry loaded in this run to
    those driver codes. Laps are enriched with weather, and with the circuit if the lake has the race's results.
    """
    lake = Lake(spark, lake_folder)
    load_sessions(open_landing(spark, input_folder), lake, drivers, rounds_per_folder)
    refresh_session_laps(lake, rounds_per_folder)
    count_exprs = F.count("*").alias("row_count"), F.count("seconds").alias(
        "timed_rows"
    )
    return (
        read_session_durations(lake)
        .groupBy(*SESSION_KEY, "dataset")
        .agg(*count_exprs, F.sum("seconds").alias("total_seconds"))
    )


def _convert_export_tables(
    landing: Landing, output: Lake, landings: dict[str, int]
) -> None:
    """Write each table named in ``landings``, saving its source file fingerprint in the table metadata."""
    blocks_df = landing.separable(
        exports.read_export_blocks(landing, list(landings)), "table_name"
    )
    if (is_headerless := exports.missing_header_condition(blocks_df)) is not None:
        _file_path_table(output, "headerless_files").replace(
            blocks_df.filter(is_headerless).select("file_path").distinct()
        )
        blocks_df = blocks_df.filter(~is_headerless)
    columns_by_table = exports.infer_columns(blocks_df)

    def convert_table(name: str) -> None:
        Table(output.spark, f"{output.folder}/{name}").overwrite(
            exports.parse_typed_rows(blocks_df, name, columns_by_table[name]),
            landings=landings[name],
            column_names=",".join(field.name for field in columns_by_table[name]),
            duration_columns=",".join(
                field.name for field in columns_by_table[name] if field.is_duration
            ),
        )

    map_concurrently(output.spark, convert_table, columns_by_table)


def convert_exports(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Convert each CSV export to a Parquet table, and return a summary of the non-empty tables.

    Types are inferred from all values, and duration strings are converted to seconds. A rerun overwrites the tables
    whose files have changed. Headerless files that would add many spurious columns are recorded and skipped.
    """
    landing = open_landing(spark, input_folder)
    current_files_df = materialize(
        exports.with_table_name(
            landing.current_listing(exports.file_pattern_for_tables())
        )
    )
    fingerprints = dict(
        current_files_df.groupBy("table_name").agg(_listing_fingerprint()).collect()
    )
    tables = {name: Table(spark, f"{output_folder}/{name}") for name in fingerprints}
    if changed_fingerprints := {
        name: fingerprint
        for name, fingerprint in fingerprints.items()
        if tables[name].notes.get("landings") != fingerprint
    }:
        _convert_export_tables(
            landing.only(current_files_df),
            Lake(spark, output_folder),
            changed_fingerprints,
        )

    def summarize_table(name: str) -> DataFrame:
        df = tables[name].read()
        metadata = tables[name].notes
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *(
                F.lit(metadata[key]).alias(key)
                for key in ("column_names", "duration_columns")
            ),
            total(
                F.count_if(column(column_name).isNull()) for column_name in df.columns
            ).alias("null_cells"),
        )

    summary_dfs = (
        summarize_table(name) for name, table in tables.items() if table.exists()
    )
    return reduce(
        DataFrame.union,
        summary_dfs,
        create_small_dataframe(spark, [], _CONVERSION_SCHEMA),
    ).filter(F.col("row_count") > 0)


def state_from_exports(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Convert the CSV exports to a lake, then build and return its race state.

    Under the output folder, the tables are written to ``lake`` and the state to ``features``.
    """
    convert_exports(spark, input_folder, f"{output_folder}/lake")
    return StateStore(spark, f"{output_folder}/features").rebuild(
        f"{output_folder}/lake"
    )


def merge_landed_laps(
    spark: SparkSession,
    input_folder: str,
    lake_folder: str,
    starting_lake: str | None = None,
) -> DataFrame:
    """Overwrite the laps of every race that has newly landed laps, leaving other races unchanged.

    Empty or unreadable files are ignored. The first merge seeds the table from the plain Parquet laps of the
    lake, or of ``starting_lake``. Returns the landed races with their ``origin``: replaced or added.
    """
    documents_df = history.read_race_documents(
        open_landing(spark, input_folder), ["laps"]
    )
    table = RaceTable(spark, f"{lake_folder}/laps_all")
    if not table.exists():
        table.overwrite(
            Lake(spark, starting_lake or lake_folder).read_or_empty("laps_all")
        )
    existing_races_df = (
        table.read().select(*RACE_KEY, F.lit("replaced").alias("origin")).distinct()
    )
    landed_laps_df = materialize(history.race_rows(documents_df, "laps"))
    races_df = materialize(
        landed_laps_df.select(*RACE_KEY)
        .distinct()
        .join(existing_races_df, list(RACE_KEY), "left")
        .fillna({"origin": "added"})
    )
    table.replace(landed_laps_df, keys=races_df)
    return races_df


def copy_training_store(
    spark: SparkSession, database_url: str, lake_folder: str
) -> dict[str, int]:
    """Copy the training store's races and laps from a JDBC database into the lake, and return their row counts."""

    def copy_table(name: str) -> int:
        return (
            Table(spark, f"{lake_folder}/{name}")
            .overwrite(read_store_table(spark, database_url, name))
            .count()
        )

    return dict(zip(STORE_TABLES, map_concurrently(spark, copy_table, STORE_TABLES)))
