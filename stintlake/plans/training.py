"""Jobs that train, save, reload, evaluate and publish models.

Models are reloaded from storage before scoring, so the metrics describe the saved artifact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlake.functions.racing import (
    RACE_KEY,
    RACE_LAP_KEY,
    STORE_LAP_KEY,
    era,
    is_wet_compound,
)
from stintlake.models import layout
from stintlake.models.common import (
    Boosting,
    compute_metrics_by_split,
    prepare_training_vectors,
)
from stintlake.models.early_stopping import PATIENCE, grow_until_stalled
from stintlake.models.pit_urgency import Network, PitUrgencyModel, fit_scaler
from stintlake.models.strategy_score import (
    ENSEMBLE_WEIGHTS,
    StrategyScoreModel,
    run_grid_search,
)
from stintlake.models.tasks import (
    ALL_TASKS,
    BRAKE_SETTING,
    LAP_TABLE,
    RESULT_TABLE,
    Task,
    TaskModel,
)
from stintlake.operators import splits
from stintlake.operators.conform import deduplicate_timed_laps
from stintlake.operators.lap_training import training_laps
from stintlake.operators.result_training import training_results
from stintlake.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    RebalancingConfig,
    is_split,
)
from stintlake.operators.strategy_features import (
    build_brake_bias_examples,
    build_brake_setting_examples,
    fit_circuit_codes,
    with_circuit_code,
)
from stintlake.plans.feature_tables import build_strategy_features
from stintlake.plans.progress import RunCheckpoint, new_run_id
from stintlake.plans.quality import MIN_TRAINING_RACES, check_readiness
from stintlake.session import map_concurrently
from stintlake.sources import files
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import (
    materialize,
    create_small_dataframe,
    write_parquet,
)

SEARCH_GRID = {"max_depth": (2, 4, 6), "learning_rate": (0.05, 0.2)}

_RUN_SCHEMA = """model_name string, eval_year bigint, train_rows bigint, eval_rows bigint, val_mae double,
    val_rmse double, val_r2 double, val_roc_auc double, promoted boolean"""
_CURVE_SCHEMA = """trees bigint, train_rows bigint, val_rows bigint, train_mae double, val_mae double, is_best boolean,
    test_mae double"""


@dataclass(frozen=True)
class TrainingResult:
    """A saved model's folder, its scored rows and its metrics per split."""

    folder: str
    scored: DataFrame
    measures: dict[str, dict]


@dataclass(frozen=True)
class Holdout:
    """Strategy laps with the latest year held out, and circuit codes fitted on the remaining years."""

    laps: DataFrame
    year: int | None
    circuit_codes: DataFrame

    @classmethod
    def of(cls, strategy_laps: DataFrame) -> Holdout:
        """Split the laps before fitting circuit codes, so the holdout year does not leak into training."""
        year = splits.get_latest_year(strategy_laps)
        laps_df = splits.with_holdout_split(strategy_laps, year)
        return cls(laps_df, year, fit_circuit_codes(laps_df.filter(is_split(TRAIN))))

    @property
    def training_laps(self) -> DataFrame:
        """The laps in the training split."""
        return self.laps.filter(is_split(TRAIN))


def standardize(holdout: Holdout, output_folder: str) -> DataFrame:
    """Fit the pit urgency model's scaler on the training years, save it, and return every lap's z-scores."""
    scaler = fit_scaler(holdout.training_laps, holdout.circuit_codes)
    files.write_json(
        holdout.laps.sparkSession, f"{output_folder}/scaling.json", asdict(scaler)
    )
    encoded_df = with_circuit_code(holdout.laps, holdout.circuit_codes)
    return encoded_df.select(
        *STORE_LAP_KEY,
        "split",
        *(score.alias(name) for name, score in scaler.scores(encoded_df).items()),
    )


def train_strategy_model(
    holdout: Holdout, models_folder: str, settings: Boosting | Network
) -> TrainingResult:
    """Train and save a new version of the strategy score or pit urgency model, based on the type of ``settings``."""
    spark = holdout.laps.sparkSession
    model_cls = (
        StrategyScoreModel if isinstance(settings, Boosting) else PitUrgencyModel
    )
    model = model_cls.fit(holdout.training_laps, holdout.circuit_codes, settings)
    folder = files.create_version_folder(spark, f"{models_folder}/{model_cls.name}")
    model.save(folder)
    labelled_df = (
        model_cls.load(spark, folder)
        .score(holdout.laps)
        .filter(F.col(model_cls.label).isNotNull())
    )
    scored_df = write_parquet(
        labelled_df.select(*STORE_LAP_KEY, "split", *model_cls.outputs),
        f"{folder}/scores",
    )
    metrics = compute_metrics_by_split(
        scored_df, model_cls.target, model_cls.prediction, model_cls.label
    )
    files.write_json(
        spark,
        f"{folder}/evaluation.json",
        {"eval_year": holdout.year, "measures": metrics},
    )
    return TrainingResult(folder, scored_df, metrics)


def train_with_bias_weights(
    holdout: Holdout,
    models_folder: str,
    settings: Boosting = Boosting(),
    rebalancing: RebalancingConfig = RebalancingConfig(),
) -> TrainingResult:
    """Train the strategy score model with old eras and wet-tyre laps upweighted, and compare it to an unweighted fit.

    The weighted model is saved as a new version. MAE is computed for both models by split, era and tyre type.
    """
    spark = holdout.laps.sparkSession
    model_cls = StrategyScoreModel
    fit_weight = F.when(is_split(TRAIN), rebalancing.weight() * rebalancing.copies())
    laps_df = holdout.laps.filter(rebalancing.keeps()).withColumn(
        "fit_weight", fit_weight
    )
    train_df = laps_df.filter(is_split(TRAIN))

    def fit_model(weight_col: str | None) -> StrategyScoreModel:
        return model_cls.fit(
            train_df, holdout.circuit_codes, settings, lap_weight=weight_col
        )

    parallelism = max(layout.max_concurrent_fits(train_df) // len(ENSEMBLE_WEIGHTS), 1)
    weighted_model, unweighted_model = map_concurrently(
        spark, fit_model, ["fit_weight", None], parallelism
    )
    folder = files.create_version_folder(spark, f"{models_folder}/{model_cls.name}")
    weighted_model.save(folder, weighting=asdict(rebalancing))
    scored_df = (
        model_cls.load(spark, folder)
        .score(laps_df)
        .withColumnRenamed(model_cls.prediction, "weighted_pred")
    )
    scored_df = unweighted_model.score(
        scored_df.drop("circuit_id_enc")
    ).withColumnRenamed(model_cls.prediction, "plain_pred")
    slice_cols = {
        "era": era("year"),
        "tyres": F.when(is_wet_compound("tire_compound"), "wet").otherwise("dry"),
    }
    output_cols = [
        *STORE_LAP_KEY,
        "split",
        "fit_weight",
        model_cls.label,
        "weighted_pred",
        "plain_pred",
    ]
    scored_df = materialize(
        scored_df.dropna(subset=model_cls.label)
        .withColumns(slice_cols)
        .select(*output_cols, *slice_cols)
    )
    mae_exprs = (
        F.avg(F.abs(F.col(f"{name}_pred") - F.col(model_cls.label)))
        for name in ("weighted", "plain")
    )
    metrics_df = (
        scored_df.withColumn("slice", F.explode(F.array("split", *slice_cols)))
        .groupBy("slice")
        .agg(*mae_exprs)
    )
    metrics = {
        name: {"weighted_mae": mae, "plain_mae": plain_mae}
        for name, mae, plain_mae in metrics_df.collect()
    }
    files.write_json(
        spark,
        f"{folder}/evaluation.json",
        {"eval_year": holdout.year, "measures": metrics},
    )
    return TrainingResult(folder, scored_df.select(*output_cols), metrics)


def select_model(
    holdout: Holdout,
    models_folder: str,
    param_grid: Mapping[str, Sequence[object]] = SEARCH_GRID,
    settings: Boosting = Boosting(),
) -> list[dict]:
    """Run a grid search validated on the holdout year, save the best model, and return all trials."""
    spark = holdout.laps.sparkSession
    validation_df = holdout.laps.filter(is_split(TEST))
    trials = run_grid_search(
        holdout.training_laps,
        validation_df,
        holdout.circuit_codes,
        param_grid,
        settings,
    )
    folder = files.create_version_folder(
        spark, f"{models_folder}/{StrategyScoreModel.name}"
    )
    results = [
        {
            **asdict(trial.model.settings),
            "train_rows": trial.train_rows,
            "val_rows": trial.val_rows,
            "val_loss": trial.val_loss,
            "is_best": trial is trials[0],
        }
        for trial in trials
    ]
    files.write_json(spark, f"{folder}/trials.json", results)
    trials[0].model.save(folder)
    return results


def train_task(
    task: Task, df: DataFrame, models_folder: str, estimator: Estimator | None = None
) -> TrainingResult:
    """Fit a task's model on the training split of ``df`` and score all labelled rows."""
    examples_df = _prepare_labelled_examples(task, df)
    model = TaskModel.fit(task, examples_df.filter(is_split(TRAIN)), estimator)
    return _save_and_evaluate(task, model, examples_df, models_folder)


def _prepare_labelled_examples(task: Task, df: DataFrame) -> DataFrame:
    return materialize(
        df.filter(F.col(task.label).isNotNull()).withColumn(
            "label", F.col(task.label).cast("double")
        )
    )


def _save_and_evaluate(
    task: Task, model: TaskModel, examples_df: DataFrame, models_folder: str
) -> TrainingResult:
    spark = examples_df.sparkSession
    folder = files.create_version_folder(spark, f"{models_folder}/{task.name}")
    model.save(spark, folder)
    if (row_count := examples_df.count()) >= layout.LARGE_ROWS:
        examples_df = layout.sort_by_z_order(examples_df, task.features, row_count)
    scored_df = materialize(TaskModel.load(spark, folder).score(examples_df))
    metrics = compute_metrics_by_split(scored_df, task.target, "prediction", "label")
    files.write_json(spark, f"{folder}/evaluation.json", {"measures": metrics})
    return TrainingResult(folder, scored_df, metrics)


def train_with_early_stopping(
    task: Task,
    df: DataFrame,
    models_folder: str,
    settings: Boosting = Boosting(),
    patience: int = PATIENCE,
) -> DataFrame:
    """Train boosted trees until the validation error stops improving, and save the model at the best iteration.

    Returns the learning curve, including the reloaded model's test error at that iteration. If the training or
    validation split is empty, the curve is empty and nothing is saved.
    """
    spark = df.sparkSession
    examples_df = _prepare_labelled_examples(task, df.dropna(subset=task.label))
    split_sizes = dict(examples_df.groupBy("split").count().collect())
    if TRAIN not in split_sizes or VALIDATION not in split_sizes:
        return create_small_dataframe(spark, [], _CURVE_SCHEMA)
    split_dfs = (examples_df.filter(is_split(name)) for name in (TRAIN, VALIDATION))
    training, validation = (
        prepare_training_vectors(split_df, task.features, task.label, task.name)
        for split_df in split_dfs
    )
    curve = grow_until_stalled(training, validation, settings, patience)
    model = TaskModel.of(
        task, replace(settings, trees=curve.best).regressor(), [curve.model]
    )
    result = _save_and_evaluate(task, model, examples_df, models_folder)
    counts = {"train_rows": split_sizes[TRAIN], "val_rows": split_sizes[VALIDATION]}
    points = [
        {
            "trees": num_trees,
            **counts,
            "train_mae": train_mae,
            "val_mae": val_mae,
            "is_best": num_trees == curve.best,
        }
        for num_trees, (train_mae, val_mae) in enumerate(
            zip(curve.train_mae, curve.val_mae), start=1
        )
    ]
    points[curve.best - 1]["test_mae"] = result.measures.get(TEST, {}).get("mae")
    files.write_json(spark, f"{result.folder}/learning_curve.json", points)
    return create_small_dataframe(spark, points, _CURVE_SCHEMA)


def build_task_examples(lake: Lake, task: Task) -> DataFrame:
    """Build a task's examples from the lake: key columns, features, label and ``split``."""
    if task.table == LAP_TABLE:
        key_cols = RACE_LAP_KEY
        split = splits.season_split("season")
        needs_style = "driving_style" in (task.label, *task.features)
        df = training_laps(
            lake.read("session_laps"), lake.read("telemetry_all"), needs_style
        )
    elif task.table == RESULT_TABLE:
        key_cols = (*RACE_KEY, "driver_id", "constructor_id", "circuit_id")
        split = splits.season_split("season")
        df = training_results(lake.read("race_results"))
    else:
        # These tables have no season column. Split by whole race to avoid leaking track data between splits.
        key_cols = STORE_LAP_KEY
        split = splits.hashed_split(["race_id"])
        if task.table == BRAKE_SETTING.table:
            df = build_brake_setting_examples(lake.read(task.table), task.features)
        else:
            df = build_brake_bias_examples(
                lake.read("lap_features"), lake.read("prediction_log")
            )
    return df.select(
        *dict.fromkeys([*key_cols, *task.features, task.label]), split.alias("split")
    )


def train_lake_task(
    spark: SparkSession,
    lake_folder: str,
    models_folder: str,
    task_name: str,
    **settings: float,
) -> TrainingResult:
    """Train the named task directly from the lake, passing ``settings`` to its estimator as hyperparameters."""
    task = ALL_TASKS[task_name]
    estimator = task.estimator(**settings)
    return train_task(
        task,
        build_task_examples(Lake(spark, lake_folder), task),
        models_folder,
        estimator,
    )


def get_latest_model(
    spark: SparkSession, output_folder: str, model_name: str
) -> dict | None:
    """Return the ``run_id`` and ``folder`` of the most recently published version of a model."""
    return files.read_latest_json(spark, f"{output_folder}/published/{model_name}")


def _publish_model(
    spark: SparkSession, output_folder: str, model_name: str, entry: dict
) -> bool:
    if get_latest_model(spark, output_folder, model_name) != entry:
        files.publish_next_json(spark, f"{output_folder}/published/{model_name}", entry)
    return True


def run_training(
    spark: SparkSession,
    lake_folder: str,
    output_folder: str,
    run_id: str | None = None,
    min_races: int = MIN_TRAINING_RACES,
    boosting: Boosting = Boosting(),
    classifier: Network = Network(),
    from_lake: bool | None = None,
) -> DataFrame:
    """Check the data, build features, train and evaluate both strategy models, and publish them.

    Nothing is written if the data check fails. Rerunning with the same ``run_id`` skips completed stages.
    Metrics do not gate publishing; they are returned with one row per model.

    ``from_lake`` defaults to True if the folder has no training store, as is the case after the weekly run. In that
    mode the models train on the lake's race state, and the data check only requires at least one timed lap.
    """
    lake, run_id = Lake(spark, lake_folder), run_id or new_run_id()
    from_lake = not lake.has("lap_features") if from_lake is None else from_lake
    run_folder = f"{output_folder}/runs/{run_id}"
    checkpoint = RunCheckpoint(spark, f"{run_folder}/finished")

    def check_training_data() -> bool:
        if (
            from_lake
            and deduplicate_timed_laps(lake.read_or_empty("laps_all")).isEmpty()
        ):
            raise ValueError(f"There are no laps to train on in {lake_folder}")
        if (
            not from_lake
            and check_readiness(spark, lake_folder, run_folder, min_races).status
        ):
            raise ValueError(
                f"Training needs at least {min_races} races and some laps in {lake_folder}"
            )
        return True

    checkpoint.once("gate", check_training_data)
    features_folder = f"{output_folder}/features"
    manifest = checkpoint.once(
        "features",
        lambda: build_strategy_features(spark, lake_folder, features_folder, from_lake),
    )
    holdout = Holdout.of(spark.read.parquet(manifest["tables"]["laps"]["path"]))
    model_configs = {
        StrategyScoreModel.name: boosting,
        PitUrgencyModel.name: classifier,
    }

    def train(name: str) -> dict:
        result = train_strategy_model(
            holdout, f"{output_folder}/models", model_configs[name]
        )
        return {"folder": result.folder, "measures": result.measures}

    results = map_concurrently(
        spark,
        lambda name: checkpoint.once(f"train_{name}", lambda: train(name)),
        model_configs,
    )

    def publish_and_summarize(name: str, result: dict) -> dict:
        entry = {"run_id": run_id, "folder": result["folder"]}
        holdout_metrics = result["measures"].get(TEST, {})
        return {
            "model_name": name,
            "eval_year": holdout.year,
            "train_rows": result["measures"][TRAIN]["n_samples"],
            "eval_rows": holdout_metrics.get("n_samples", 0),
            **{
                f"val_{metric}": holdout_metrics.get(metric)
                for metric in ("mae", "rmse", "r2", "roc_auc")
            },
            "promoted": checkpoint.once(
                f"publish_{name}",
                lambda: _publish_model(spark, output_folder, name, entry),
            ),
        }

    return create_small_dataframe(
        spark, map(publish_and_summarize, model_configs, results), _RUN_SCHEMA
    )
