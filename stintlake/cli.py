"""Command-line interface: ``python -m stintlake COMMAND INPUT OUTPUT``. The job's status is the exit code."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintlake.models.common import Boosting
from stintlake.models.early_stopping import PATIENCE
from stintlake.models.tasks import ALL_TASKS
from stintlake.plans import (
    advising,
    backtesting,
    feature_tables,
    ingestion,
    quality,
    state_store,
    training,
    weekly,
)
from stintlake.plans.quality import QualityReport
from stintlake.queries import all_queries
from stintlake.session import build_session
from stintlake.sources.lake import Lake
from stintlake.sources.tables import Table
from stintlake.sources.workspace import materialize
from stintlake.streaming import advice, health, latency, race_state, telemetry
from stintlake.streaming.runner import StreamOptions

PREVIEW_ROWS = 40

STREAMS = {
    "messages": telemetry.start_message_ingest,
    "lap-features": telemetry.start_lap_features,
    "health": health.start_health_monitor,
    "latency": latency.start_latency_monitor,
    "pit-advice": advice.start_pit_advice,
    "race-state": race_state.start_race_state,
}

PATH_ARGUMENTS = {
    "input": "the landing folder or lake to read",
    "output": "the folder to write to",
    "table": "the folder of a stored table",
    "database": "the JDBC address of the training store",
}

# Option definitions shared by all commands. An omitted option falls back to the job's default.
OPTIONS = {
    "run_id": {
        "help": "name of the run; give it again to continue after an interruption"
    },
    "seasons": {"type": int, "nargs": "+", "help": "only these seasons"},
    "force_seasons": {
        "type": int,
        "nargs": "+",
        "help": "compute these seasons even if they are stored",
    },
    "force_races": {
        "nargs": "+",
        "metavar": "SEASON_ROUND",
        "help": "compute these races even if they are stored",
    },
    "drivers": {
        "nargs": "+",
        "metavar": "CODE",
        "help": "keep only these drivers' telemetry",
    },
    "rounds_per_folder": {
        "type": int,
        "help": "how many consecutive rounds share a folder",
    },
    "shards": {"type": int, "help": "number of shards"},
    "min_races": {"type": int, "help": "races needed to start training"},
    "from_lake": {
        "action": "store_true",
        "help": "learn from the lake's race state even if it has a training store",
    },
    "trees": {"type": int, "help": "trees of each boosted regressor or forest"},
    "max_depth": {"type": int, "help": "levels of each tree"},
    "patience": {
        "type": int,
        "help": "stop after so many trees without a lower validation error",
    },
    "learning_rate": {"type": float, "help": "learning rate of each boosted regressor"},
    "task_name": {"choices": list(ALL_TASKS), "required": True},
    "stream": {"choices": list(STREAMS), "required": True},
    "interval": {"help": "keep running, with a batch this often, such as '10 seconds'"},
    "state_partitions": {
        "type": int,
        "help": "partitions of a new stream's state; by default the session's",
    },
    "name": {
        "choices": list(all_queries()),
        "required": True,
        "metavar": "QUERY",
        "help": "one of those below",
    },
}


def refresh_state(
    spark: SparkSession, lake_folder: str, output_folder: str, **selection: list
) -> dict:
    """Compute and store race state for races that are missing or selected for a forced refresh."""
    return {
        "load": state_store.StateStore(spark, output_folder).refresh(
            lake_folder, **selection
        )
    }


def train(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    run_id: str | None = None,
    min_races: int = quality.MIN_TRAINING_RACES,
    from_lake: bool | None = None,
    **boosting: float,
) -> DataFrame:
    """Validate the data, build features, and train, evaluate and publish both strategy models."""
    config = Boosting(**boosting)
    return training.run_training(
        spark,
        lake_folder,
        output_folder,
        run_id,
        min_races,
        config,
        from_lake=from_lake,
    )


def train_weighted(
    spark: SparkSession, lake_folder: str, output_folder: str, **boosting: float
) -> training.TrainingResult:
    """Train the strategy score model with old eras and wet-tyre laps upweighted, and compare to an unweighted fit."""
    holdout = training.Holdout.of(
        materialize(feature_tables.load_strategy_laps(Lake(spark, lake_folder)))
    )
    return training.train_with_bias_weights(
        holdout, output_folder, Boosting(**boosting)
    )


def grow_task(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    task_name: str,
    patience: int = PATIENCE,
    **boosting: float,
) -> DataFrame:
    """Train boosted trees for a task with early stopping on validation error, and keep the best tree count."""
    task = ALL_TASKS[task_name]
    examples = training.build_task_examples(Lake(spark, lake_folder), task)
    return training.train_with_early_stopping(
        task, examples, output_folder, Boosting(**boosting), patience
    ).filter("is_best")


def follow(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    stream: str,
    **options: str | int,
) -> None:
    """Run a streaming job, by default until all available data has been processed."""
    STREAMS[stream](
        spark, feed_folder, output_folder, StreamOptions(**options)
    ).awaitTermination()


def query(
    spark: SparkSession, lake_folder: str, output_folder: str, name: str
) -> DataFrame:
    """Write the result of a named query to a table of the same name."""
    return Table(spark, f"{output_folder}/{name}").overwrite(
        all_queries()[name](spark, lake_folder)
    )


def compact(spark: SparkSession, table_folder: str) -> dict:
    """Compact a stored table into fewer files and list the folders it no longer uses."""
    table = Table(spark, table_folder)
    table.rewrite(table.read())
    return {"unused_folders": table.unused_folders()}


@dataclass(frozen=True)
class Command:
    """A subcommand whose job takes the Spark session and a subset of :data:`PATH_ARGUMENTS` and :data:`OPTIONS`."""

    job: Callable[..., object]
    options: Sequence[str] = ()
    places: Sequence[str] = ("input", "output")
    notes: str | None = None


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("`", "")


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {_get_docstring_summary(function)}"
        for name, function in all_queries().items()
    )


_TREE_OPTIONS = ("trees", "max_depth", "learning_rate")

COMMANDS = {
    "weekly": Command(weekly.refresh_lake, ["run_id"]),
    "post-race": Command(weekly.refresh_after_race),
    "ingest-history": Command(ingestion.ingest_history),
    "ingest-sessions": Command(
        ingestion.ingest_sessions, ["drivers", "rounds_per_folder"]
    ),
    "convert": Command(ingestion.convert_exports),
    "export-state": Command(ingestion.state_from_exports),
    "merge-laps": Command(ingestion.merge_landed_laps),
    "copy-store": Command(ingestion.copy_training_store, places=["database", "output"]),
    "validate": Command(quality.run_validation),
    "anomalies": Command(quality.report_anomalies),
    "bias": Command(quality.report_bias),
    "schema-drift": Command(quality.report_schema_drift),
    "model-errors": Command(quality.report_model_errors),
    "readiness": Command(quality.check_readiness, ["min_races"]),
    "refresh-state": Command(
        refresh_state, ["seasons", "force_seasons", "force_races"]
    ),
    "transitions": Command(state_store.build_transitions, ["seasons"]),
    "lap-summaries": Command(feature_tables.build_lap_summaries),
    "driver-profiles": Command(feature_tables.build_driver_profiles),
    "preprocess": Command(feature_tables.preprocess),
    "strategy-features": Command(feature_tables.build_strategy_features, ["from_lake"]),
    "shards": Command(feature_tables.export_shards, ["shards"]),
    "cost-strategies": Command(backtesting.cost_strategies),
    "backtest": Command(backtesting.backtest_strategies, ["seasons"]),
    "backtest-rule": Command(backtesting.backtest_one_stop_rule, ["seasons"]),
    "train": Command(train, ["run_id", "min_races", "from_lake", *_TREE_OPTIONS]),
    "train-weighted": Command(train_weighted, _TREE_OPTIONS),
    "train-task": Command(training.train_lake_task, ["task_name", *_TREE_OPTIONS]),
    "grow-task": Command(grow_task, ["task_name", "patience", *_TREE_OPTIONS]),
    "advise": Command(advising.advise),
    "stream": Command(follow, ["stream", "interval", "state_partitions"]),
    "query": Command(query, ["name"], notes=_format_query_list()),
    "compact": Command(compact, places=["table"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="stintlake", description="Motor-racing data jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default spark-submit or the Spark defaults decide",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command.job),
            description=inspect.getdoc(command.job).replace("`", ""),
            epilog=command.notes,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        for path_arg in command.places:
            subparser.add_argument(path_arg, help=PATH_ARGUMENTS[path_arg])
        for option in command.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def _print_result(outcome: object) -> None:
    if isinstance(outcome, QualityReport):
        _print_result(outcome.rows)
    elif isinstance(outcome, backtesting.BacktestResult | training.TrainingResult):
        _print_result(outcome.measures)
    elif isinstance(outcome, DataFrame):
        outcome.show(PREVIEW_ROWS, truncate=60)
    elif outcome is not None:
        print(json.dumps(outcome, indent=2))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result and return its exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    spark = build_session(arguments.pop("master"))
    paths = [arguments.pop(path_arg) for path_arg in command.places]
    outcome = command.job(spark, *paths, **arguments)
    _print_result(outcome)
    return outcome.status if isinstance(outcome, QualityReport) else 0
