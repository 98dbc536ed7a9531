"""Tests for order statistics across multiple partitions, checked against local Python implementations."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintlake.operators.metrics import compute_binary_metrics
from stintlake.operators.ordering import (
    exact_quantiles,
    with_row_numbers,
    with_running_total,
)
from tests.building import make_dataframe, values

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(size=900):
    """Generate rows with one hot group that spans multiple partitions and one group with a null key."""
    rng = Random(3)
    groups = rng.choices(["hot", "a", "z", None], [20, 1, 1, 3], k=size)
    return [
        (group, key, rng.randint(-2, 5))
        for group, key in zip(groups, rng.sample(range(5000), size))
    ]


def test_running_totals_accumulate_across_partitions_and_reset_per_group():
    rows = make_skewed_rows()
    group_totals = Counter()
    expected = []
    for group, _, weight in sorted(rows, key=lambda row: row[1]):
        group_totals[group] += weight
        expected.append(group_totals[group])
    totals_df = with_running_total(
        make_dataframe("team string, key int, n int", rows),
        "total",
        F.col("n"),
        ["key"],
        ["team"],
    )
    assert values(totals_df, "total", by="key") == expected


def test_row_numbers_follow_code_point_order():
    labels = ["", "Z", "a", "a ", "é", "ｚ", "𝒜", *(f"m{i}" for i in range(200))]
    numbered_df = with_row_numbers(
        make_dataframe("label string", [(label,) for label in labels]),
        "place",
        ["label"],
    )
    assert values(numbered_df, "place", "label") == list(enumerate(sorted(labels), 1))


@pytest.mark.parametrize("value", ["key", "n"])
def test_quantiles_match_numpy_with_few_or_many_ties(value):
    rows = [*make_skewed_rows(), ("single", 4, 4), ("hot", None, None)]
    probabilities = [0, 0.33, 0.5, 0.66, 0.875, 1]
    quantile_rows = exact_quantiles(
        make_dataframe("team string, key int, n int", rows),
        value,
        probabilities,
        ["team"],
    ).collect()
    assert len(quantile_rows) == 5
    for group in quantile_rows:
        group_values = [
            row[1 if value == "key" else 2]
            for row in rows
            if row[0] == group.team and row[1] is not None
        ]
        assert (group["quantiles"], group["count"]) == (
            pytest.approx(np.quantile(group_values, probabilities)),
            len(group_values),
        )


def test_quantile_at_data_point_has_no_interpolation_error():
    df = make_dataframe("x double", [(i / 7,) for i in range(101)])
    assert exact_quantiles(df, "x", [0.29, 0.57]).first().quantiles == [29 / 7, 57 / 7]


def test_roc_auc_matches_brute_force_pairwise_comparison():
    rng = Random(5)
    rows = [
        ("both", round(rng.random() * 0.8 + label * 0.2, 2), label)
        for label in rng.choices([0, 1], k=400)
    ]
    positives, negatives = (
        [score for _, score, label in rows if label == target_label]
        for target_label in (1, 0)
    )
    expected_auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    scored_df = make_dataframe(
        "kind string, score double, label int", [*rows, ("one class", 0.3, 1)]
    )
    metrics_df = compute_binary_metrics(scored_df, "score", "label", ["kind"])
    assert values(metrics_df, "roc_auc", by="kind") == [
        pytest.approx(expected_auc),
        None,
    ]
