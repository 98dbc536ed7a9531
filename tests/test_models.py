"""Tests for model accuracy on held-out seasons, save/load round trips and the training pipeline."""

import json
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from stintlake.models import layout
from stintlake.models.common import Boosting, prepare_training_vectors
from stintlake.models.pit_urgency import Network, PitUrgencyModel
from stintlake.models.strategy_score import StrategyScoreModel
from stintlake.operators.pit_calls import evaluate_pit_call_timing
from stintlake.plans import advising, training, weekly
from stintlake.plans.feature_tables import load_strategy_laps
from stintlake.queries import all_queries, models
from stintlake.session import map_concurrently
from stintlake.sources.lake import Lake
from stintlake.sources.workspace import materialize
from tests.building import make_dataframe, records, values, write_files, write_table
from tests.comparison import assert_same_rows

SMALL_BOOSTING_PARAMS = Boosting(trees=2, max_depth=2)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run every model query on the sample lake and return pandas DataFrames keyed by query name."""
    query_names = [
        name
        for name, query in all_queries().items()
        if query.__module__ == models.__name__
    ]
    arrow_tables = map_concurrently(
        spark,
        lambda name: all_queries()[name](spark, sample_dir).toArrow(),
        query_names,
        at_once=4,
    )
    return {name: table.to_pandas() for name, table in zip(query_names, arrow_tables)}


@pytest.fixture(scope="module")
def holdout(spark, awkward_dir):
    return training.Holdout.of(
        materialize(load_strategy_laps(Lake(spark, awkward_dir)))
    )


def relative_rmse(pdf, split):
    """Return the split's RMSE divided by that of a baseline that always predicts the training mean."""
    train_mean = pdf.label[pdf.split == "train"].mean()
    split_pdf = pdf[pdf.split == split]
    return np.sqrt(
        ((split_pdf.prediction - split_pdf.label) ** 2).mean()
        / ((train_mean - split_pdf.label) ** 2).mean()
    )


def r_squared(label, prediction):
    return 1 - ((prediction - label) ** 2).sum() / ((label - label.mean()) ** 2).sum()


def roc_auc(label, score):
    n_positive = (label == 1).sum()
    return (score.rank()[label == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(label) - n_positive)
    )


@pytest.mark.parametrize(
    "name", ["tire_degradation_model", "pit_window_model", "race_outcome_model"]
)
def test_regressors_beat_mean_baseline_on_held_out_seasons(results, name):
    assert relative_rmse(results[name], "test") < 1


def test_models_learn_throttle_derived_labels(results):
    fuel_pdf, style_pdf = (
        results[name].query("split == 'test'")
        for name in ("fuel_consumption_model", "driving_style_model")
    )
    assert r_squared(fuel_pdf.label, fuel_pdf.prediction) >= 0.8
    assert (style_pdf.label == style_pdf.prediction).mean() >= 0.75


def test_models_with_weak_features_beat_baseline_on_training_data_with_bounded_error(
    results,
):
    assert relative_rmse(results["safety_car_model"], "train") < 1
    assert relative_rmse(results["safety_car_model"], "test") <= 1.3
    overtakes_pdf = results["overtake_model"].query("split == 'train'")
    assert overtakes_pdf.prediction.between(0, 1).all()
    assert roc_auc(overtakes_pdf.label, overtakes_pdf.prediction) > 0.5
    assert overtakes_pdf.prediction.mean() == pytest.approx(
        overtakes_pdf.label.mean(), abs=0.1
    )


def test_strategy_models_generalize_to_latest_season_and_training_run_reports_metrics(
    results,
):
    strategy_pdf, pit_pdf = (
        results[name].query("split == 'test'")
        for name in ("strategy_model", "pit_urgency_model")
    )
    assert (
        r_squared(strategy_pdf.strategy_score, strategy_pdf.strategy_score_pred) >= 0.5
    )
    auc = roc_auc(pit_pdf.pit_label, pit_pdf.pit_urgency)
    assert auc >= 0.65
    assert (pit_pdf.recommend_pit == (pit_pdf.pit_urgency > 0.7)).all()
    assert (
        pit_pdf.recommend_pit[pit_pdf.pit_label == 1].mean() >= 0.4
        and 0 < pit_pdf.recommend_pit.mean() < 0.25
    )
    run_metrics = results["training_run"].set_index("model_name")
    assert run_metrics.eval_rows.to_dict() == {
        "strategy_model": len(strategy_pdf),
        "pit_urgency_model": len(pit_pdf),
    }
    assert run_metrics.val_r2["strategy_model"] >= 0.5
    assert run_metrics.val_roc_auc["pit_urgency_model"] == pytest.approx(auc, abs=1e-3)
    assert run_metrics.promoted.all()


def test_pit_advice_uses_model_for_all_and_only_scored_laps(results):
    advice_pdf = results["model_pit_advice"]
    scored_pdf = advice_pdf[advice_pdf.model_source == "ml_model"]
    assert (
        len(advice_pdf)
        > len(scored_pdf)
        == len(results["pit_urgency_model"])
        == advice_pdf.pit_urgency.count()
    )
    assert (
        (scored_pdf.recommended_action == "PIT_SOON") == (scored_pdf.pit_urgency > 0.5)
    ).all()
    assert set(scored_pdf.recommended_action) == {"PIT_SOON", "CONTINUE"}


def test_consecutive_recommendations_count_as_one_call_that_can_match_multiple_stops():
    laps = [
        (1, 1, lap, int(lap in (11, 12, 13, 20)), int(lap in (12, 13, 14)))
        for lap in (11, 12, 13, 14, 20)
    ]
    schema = "race_id bigint, driver_id bigint, lap_number bigint, recommend_pit bigint, pit_label bigint"
    timing_df = evaluate_pit_call_timing(
        make_dataframe(schema, [*laps, (1, 2, 11, 0, 0)])
    )
    assert values(timing_df, *timing_df.columns[1:]) == [
        (1, [11, 12, 13, 20], [12, 13, 14], 2, 3, 1, 2, 2 / 3, 0.5, False),
        (2, [], [], 0, 0, 0, 0, 2 / 3, 0.5, False),
    ]


def test_most_held_out_pit_calls_and_stops_match_within_two_laps(results):
    overall_metrics = results["pit_timing_accuracy"].iloc[0]
    assert min(overall_metrics.timing_accuracy, overall_metrics.call_precision) >= 0.5


def test_bias_weights_reduce_error_on_upweighted_laps(results):
    predictions_pdf = results["bias_weighted_training"]
    upweighted_pdf = predictions_pdf.query("fit_weight > 1")
    test_pdf = predictions_pdf.query("split == 'test'")
    assert (
        set(upweighted_pdf.fit_weight) <= {3, 5, 15}
        and test_pdf.fit_weight.isna().all()
    )
    prediction_cols = "weighted_pred", "plain_pred"
    weighted_fit_loss, unweighted_fit_loss = (
        (
            upweighted_pdf.fit_weight
            * (upweighted_pdf[col] - upweighted_pdf.strategy_score) ** 2
        ).sum()
        for col in prediction_cols
    )
    assert weighted_fit_loss < unweighted_fit_loss
    assert all(
        r_squared(test_pdf.strategy_score, test_pdf[col]) >= 0.5
        for col in prediction_cols
    )


@pytest.fixture
def fits_running(monkeypatch):
    """Record the number of concurrent ``GBTRegressor.fit`` calls at the start of each fit."""
    active_uids = set()
    concurrency_counts = []
    original_fit = GBTRegressor.fit

    def fit_with_tracking(estimator, vectors_df):
        active_uids.add(estimator.uid)
        concurrency_counts.append(len(active_uids))
        time.sleep(0.5)
        model = original_fit(estimator, vectors_df)
        active_uids.remove(estimator.uid)
        return model

    monkeypatch.setattr(GBTRegressor, "fit", fit_with_tracking)
    return concurrency_counts


def test_fits_exceeding_memory_budget_run_sequentially_with_same_results(
    holdout, tmp_path, monkeypatch, fits_running
):
    concurrent_result = training.train_with_bias_weights(
        holdout, str(tmp_path), SMALL_BOOSTING_PARAMS
    )
    assert max(fits_running) > 1
    monkeypatch.setattr(layout, "CACHED_BYTES_PER_ROW", 1 << 40, raising=False)
    sequential_result = training.train_with_bias_weights(
        holdout, str(tmp_path), SMALL_BOOSTING_PARAMS
    )
    assert fits_running[4:] == [1, 1, 1, 1]
    assert_same_rows(sequential_result.scored, concurrent_result.scored)


def test_trials_exceeding_memory_budget_run_sequentially(
    holdout, tmp_path, monkeypatch, fits_running
):
    monkeypatch.setattr(layout, "CACHED_BYTES_PER_ROW", 1 << 40, raising=False)
    training.select_model(
        holdout, str(tmp_path), {"max_depth": (1, 2, 3)}, SMALL_BOOSTING_PARAMS
    )
    assert fits_running == [1, 1, 1]


def test_max_concurrent_fits_decreases_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(
        layout, "_cache_bytes", lambda _: 1000 * layout.CACHED_BYTES_PER_ROW
    )
    assert [
        layout.max_concurrent_fits(spark.range(row_count))
        for row_count in (0, 250, 500, 501, 5000)
    ] == [1000, 4, 2, 1, 1]


def test_both_strategy_models_can_be_trained_from_lake(results):
    results_by_model = dict(list(results["lake_training_run"].groupby("model_name")))
    strategy_pdf = results_by_model["strategy_model"]
    pit_pdf = results_by_model["pit_urgency_model"].query("split == 'test'")
    test_pdf = strategy_pdf.query("split == 'test'")
    train_mean = strategy_pdf.query("split == 'train'").label.mean()
    assert (test_pdf.prediction - test_pdf.label).abs().median() < (
        train_mean - test_pdf.label
    ).abs().median()
    assert roc_auc(pit_pdf.label, pit_pdf.prediction) >= 0.65


def test_features_used_to_derive_label_dominate_feature_importance(results):
    importance_by_model = dict(list(results["feature_importance"].groupby("model_no")))
    assert list(importance_by_model[1].importance) != list(
        importance_by_model[2].importance
    )
    for model_pdf in importance_by_model.values():
        assert (
            list(model_pdf.importance_rank) == list(range(1, 15))
            and model_pdf.importance.is_monotonic_decreasing
        )
        assert model_pdf.importance.sum() == pytest.approx(1)
        assert (
            model_pdf.importance[
                model_pdf.feature.isin(["position", "lap_time_delta"])
            ].sum()
            >= 0.5
        )


def test_grid_search_marks_only_lowest_loss_trial_as_best(results):
    trials_pdf = results["model_selection"]
    strategy_pdf = results["strategy_model"]
    train_mean = strategy_pdf.strategy_score[strategy_pdf.split == "train"].mean()
    test_labels = strategy_pdf.strategy_score[strategy_pdf.split == "test"]
    assert len(trials_pdf) == 6 and set(trials_pdf.val_rows) == {len(test_labels)}
    assert list(trials_pdf.val_loss[trials_pdf.is_best]) == [trials_pdf.val_loss.min()]
    assert trials_pdf.val_loss.min() < (test_labels - train_mean).abs().mean()


@pytest.mark.parametrize("grid", [{}, {"max_depth": []}, {"max_depth": range(1, 22)}])
def test_grid_search_requires_one_to_twenty_trials(holdout, tmp_path, grid):
    with pytest.raises(ValueError, match="1 to 20 trials"):
        training.select_model(holdout, str(tmp_path), grid)


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (StrategyScoreModel, SMALL_BOOSTING_PARAMS),
        (PitUrgencyModel, Network(hidden_layers=(4,), iterations=3)),
    ],
)
def test_reloaded_model_matches_original_scores_on_subset(
    spark, holdout, tmp_path, kind, settings
):
    model = kind.fit(holdout.training_laps, holdout.circuit_codes, settings)
    model.save(str(tmp_path))
    reloaded_model = kind.load(spark, str(tmp_path))
    assert reloaded_model.settings == settings
    subset_filter = F.col("race_id") >= 5
    assert_same_rows(
        reloaded_model.score(holdout.laps.where(subset_filter)),
        model.score(holdout.laps).where(subset_filter),
    )


def test_pit_model_has_no_leakage_from_target_lap_and_requires_full_sequences(holdout):
    model = PitUrgencyModel.fit(
        holdout.training_laps, holdout.circuit_codes, Network(iterations=3)
    )
    laps_df = holdout.laps.where("lap_number <= 11")
    perturbed_df = laps_df.withColumn(
        "tire_age_laps",
        F.when(F.col("lap_number") < 11, F.col("tire_age_laps")).otherwise(99),
    )
    assert_same_rows(
        model.score(perturbed_df).drop("tire_age_laps"),
        model.score(laps_df).drop("tire_age_laps"),
    )
    with pytest.raises(ValueError, match="nothing to train"):
        PitUrgencyModel.fit(holdout.laps.where("lap_number < 9"), holdout.circuit_codes)


def test_large_training_set_keeps_all_rows_and_clusters_them_deterministically(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "LARGE_ROWS", 1000)
    special_values_expr = "array(double('nan'), double('inf'), double('-inf'), NULL, 1)[int(id % 5)] AS odd"
    input_df = spark.range(20_000).selectExpr(
        "id % 101 AS a",
        "7 AS constant",
        special_values_expr,
        "id % 2 = 0 AS flag",
        "id AS y",
    )
    vectors_df, repartitioned_vectors_df = (
        prepare_training_vectors(df, input_df.columns[:-1], "y", "m")
        for df in (input_df, input_df.repartition(3))
    )
    stored_rows = vectors_df.collect()
    assert sorted(row.label for row in stored_rows) == list(range(20_000))
    assert all(row.features[0] == row.label % 101 for row in stored_rows)
    assert np.abs(np.diff([row.features[0] for row in stored_rows])).mean() < 15
    grouped_by_file = (
        df.withColumn("file", F.input_file_name()).groupBy("file")
        for df in (vectors_df, repartitioned_vectors_df)
    )
    assert_same_rows(
        *(
            grouped.agg(F.xxhash64(F.collect_list("label")).alias("order")).drop("file")
            for grouped in grouped_by_file
        )
    )


def test_brake_bias_model_learns_synthetic_dependence_on_fuel_and_tire_age(
    spark, tmp_path
):
    keys = [(race, 1, lap) for race in range(30) for lap in range(1, 21)]
    laps = [(*key, key[2] % 7) for key in keys]
    outcomes = [(*key, 58 - 0.15 * key[2] + 0.3 * tire_age) for *key, tire_age in laps]
    write_table(
        tmp_path,
        "lap_features",
        records("race_id driver_id lap_number tire_age_laps", laps),
    )
    label_records = records(
        "race_id driver_id lap_number actual", outcomes, model_name="brake_bias"
    )
    write_table(tmp_path, "prediction_log", label_records)
    test_rows = (
        models.brake_bias_model(spark, str(tmp_path)).where("split = 'test'").collect()
    )
    assert test_rows and all(abs(row.prediction - row.label) < 0.1 for row in test_rows)


def test_failed_input_validation_writes_no_output(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="at least 500 races"):
        training.run_training(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="no laps"):
        training.run_training(spark, str(tmp_path), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_training_runs_on_weekly_run_output(spark, tmp_path):
    # The lap documents are synthetic.
    laps = [
        {
            "number": str(lap),
            "Timings": [{"driverId": "ada", "position": "1", "time": "90"}],
        }
        for lap in range(15)
    ]
    files = {
        f"history/laps/{season}/1.json": json.dumps({"Laps": laps})
        for season in (2023, 2024)
    }
    weekly.refresh_lake(
        spark, write_files(tmp_path / "landing", files), f"{tmp_path}/out"
    )
    summary_df = training.run_training(
        spark,
        f"{tmp_path}/out/lake",
        f"{tmp_path}/trained",
        boosting=SMALL_BOOSTING_PARAMS,
    )
    assert values(summary_df, "model_name", "eval_year", "eval_rows", "promoted") == [
        ("pit_urgency_model", 2024, 5, True),
        ("strategy_model", 2024, 14, True),
    ]


def test_brake_setting_model_is_robust_to_invalid_readings(spark, results, awkward_dir):
    assert relative_rmse(results["brake_setting_model"], "test") < 0.8
    edge_case_rows = models.brake_setting_model(spark, awkward_dir).collect()
    assert edge_case_rows and all(
        abs(row.prediction - row.label) < 0.1 for row in edge_case_rows
    )


def test_restarted_run_reuses_completed_stages_and_publishes_only_on_success(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_pipeline():
        return training.run_training(
            spark,
            awkward_dir,
            str(tmp_path),
            "nightly",
            1,
            SMALL_BOOSTING_PARAMS,
            Network(iterations=2),
        )

    def get_advice_sources():
        return {
            lap.model_source
            for lap in advising.advise(spark, awkward_dir, str(tmp_path)).collect()
        }

    with monkeypatch.context() as patch:
        patch.setattr(PitUrgencyModel, "fit", Mock(side_effect=RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run_pipeline()
    assert training.get_latest_model(spark, str(tmp_path), "strategy_model") is None
    assert get_advice_sources() == {"rule_based_fallback"}

    monkeypatch.setattr(
        StrategyScoreModel,
        "fit",
        Mock(side_effect=AssertionError("a finished stage ran again")),
    )
    assert run_pipeline().count() == 2
    assert [path.name for path in (tmp_path / "features").iterdir()] == ["v1"]
    latest_model = training.get_latest_model(spark, str(tmp_path), "pit_urgency_model")
    assert (
        latest_model["run_id"] == "nightly"
        and Path(latest_model["folder"], "evaluation.json").exists()
    )
    assert get_advice_sources() == {"ml_model", "rule_based_fallback"}
