"""Queries on landed files: parsing, loading, conversion and the weekly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.columns import lookup
from stintlake.functions.racing import RACE_KEY, SESSION_LAP_KEY, weather_label
from stintlake.operators.joins import join_lookup
from stintlake.operators.race_state import STATE_COLUMNS, TEMPERATURE_COLUMNS
from stintlake.plans import ingestion, quality, weekly
from stintlake.plans.ledger import LOAD_NO_COLUMN, get_latest_load_numbers
from stintlake.plans.state_store import StateStore
from stintlake.session import map_concurrently
from stintlake.sources import exports, history
from stintlake.sources.lake import Lake
from stintlake.sources.landing import LandingLog, open_landing
from stintlake.sources.workspace import generate_output_path

# The first run of the landing log replay loads only files that landed before this date.
FIRST_RUN_DAY = "2024-08-19"


def _read_race_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    documents_df = ingestion.parse_race_files(
        spark, data_dir, generate_output_path(spark, dataset), [dataset]
    )
    return history.race_rows(documents_df, dataset)


def weekly_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline and return the status and row count of each stage."""
    return weekly.refresh_lake(
        spark, data_dir, generate_output_path(spark, "weekly")
    ).rows


def incremental_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each race's datasets after three post-race runs: a partial landing log, the full log, and a rerun."""
    folder = generate_output_path(spark, "incremental")
    landing_log_df = Lake(spark, data_dir).read("raw_files")
    lake = Lake(spark, f"{folder}/lake")
    store = StateStore(spark, f"{folder}/features")
    run_by_load: dict[str, int] = {}
    for run, snapshot_df in enumerate(
        [
            landing_log_df.filter(F.col("landed_at") < FIRST_RUN_DAY),
            landing_log_df,
            landing_log_df,
        ],
        start=1,
    ):
        weekly.load_new_files(LandingLog(snapshot_df), lake, store)
        for feed, load_no in get_latest_load_numbers(lake).items():
            run_by_load.setdefault(f"{feed} {load_no}", run)
    run = (
        lookup(F.concat_ws(" ", "feed", LOAD_NO_COLUMN), run_by_load)
        .cast("bigint")
        .alias("loaded_in_run")
    )
    return weekly.summarize_loaded_datasets(lake, store).select(
        *RACE_KEY, "dataset", "files", "row_count", run, "state_rows"
    )


def export_race_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every driver's race state using only the tables converted from the CSV exports."""
    return ingestion.state_from_exports(
        spark, data_dir, generate_output_path(spark, "exports")
    ).select(*STATE_COLUMNS)


def ingested_lap_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested session lap with its circuit and the weather as of that lap's session time."""
    landing = open_landing(spark, data_dir)
    lake = Lake(spark, generate_output_path(spark, "conditions"))
    map_concurrently(
        spark,
        lambda loader: loader(landing, lake),
        [ingestion.load_history, ingestion.load_sessions],
    )
    weather = weather_label("rainfall").alias("weather")
    laps_df = ingestion.refresh_session_laps(lake).read()
    return laps_df.select(
        *SESSION_LAP_KEY,
        "lap_time",
        "clock_s",
        "reading_s",
        *TEMPERATURE_COLUMNS,
        weather,
        "circuit_id",
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or removed between consecutive landed files of each CSV feed."""
    return quality.report_schema_drift(
        spark, data_dir, generate_output_path(spark, "drift")
    )


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history feed, and count files and stored rows per season and dataset."""
    return ingestion.ingest_history(
        spark, data_dir, generate_output_path(spark, "history")
    )


def session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the car-data feed, and summarize stored rows and their durations per session and dataset."""
    return ingestion.ingest_sessions(
        spark, data_dir, generate_output_path(spark, "sessions")
    )


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports to Parquet and return a summary of each table written."""
    return ingestion.convert_exports(
        spark, data_dir, generate_output_path(spark, "exports")
    )


def post_race_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly landed races into the lap table and return it; ``origin`` is kept, replaced or added."""
    folder = generate_output_path(spark, "upsert")
    upserted_races_df = ingestion.merge_landed_laps(
        spark, data_dir, folder, starting_lake=data_dir
    )
    return join_lookup(
        Lake(spark, folder).read("laps_all"), upserted_races_df, RACE_KEY, "left"
    ).fillna({"origin": "kept"})


def json_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed record for each season, circuit and driver."""
    tables = ingestion.upsert_dimensions(
        spark, data_dir, generate_output_path(spark, "dimensions")
    )
    return history.build_dimension_lookup(**tables)


def json_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per classified driver in the landed result documents."""
    return _read_race_dataset(spark, data_dir, "results")


def json_lap_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per timing in the landed, paginated lap documents."""
    return _read_race_dataset(spark, data_dir, "laps")


def json_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop in the landed pit stop documents."""
    return _read_race_dataset(spark, data_dir, "pit_stops")


def json_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per driver in the landed qualifying documents, with the three segment times."""
    return _read_race_dataset(spark, data_dir, "qualifying")


def unreadable_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current race documents that contain malformed JSON and must be fetched again."""
    documents_df = history.read_race_documents(open_landing(spark, data_dir))
    return documents_df.filter(~F.col("readable")).select(
        "file_path", "dataset", *RACE_KEY
    )


def csv_union_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly lap exports by column name."""
    return exports.read_yearly_laps(open_landing(spark, data_dir))


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the telemetry exports' duration columns, both raw and converted to seconds."""
    blocks = exports.read_export_blocks(
        open_landing(spark, data_dir), ["telemetry_laps_all", "telemetry_all"]
    )
    return exports.extract_duration_values(blocks)
