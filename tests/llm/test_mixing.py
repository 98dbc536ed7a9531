"""Tests for temperature-based source mixing: exponent selection, token budgets and ordering."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from stintlake.llm.mixing import (
    MixingPolicy,
    choose_exponent,
    mix_sources,
    compute_mixing_order,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    write_documents,
)

POLICY = MixingPolicy(target_entropy=0.97, max_epochs=8, block_tokens=60)
SOURCE_SIZES = {"large": 800, "middle": 150, None: 50}


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return [
        (doc_id, generate_text(rng, rng.randint(0, 18)), None, source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def order(rows):
    return compute_mixing_order(documents(rows), POLICY)


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    sizes = np.array([10.0, 100.0, 880.0])
    source_counts = np.array([2.0, 1.0, 1.0])

    def compute_weights(**policy_kwargs):
        powers = np.repeat(sizes, [2, 1, 1]) ** choose_exponent(
            sizes, source_counts, 1000, MixingPolicy(**policy_kwargs)
        )
        return powers / powers.sum()

    uncapped_weights = compute_weights(target_entropy=0.9, max_epochs=100)
    assert -(uncapped_weights * np.log(uncapped_weights)).sum() == pytest.approx(
        0.9 * np.log(4)
    )
    assert compute_weights(target_entropy=0.9, max_epochs=3)[
        0
    ] * 1000 / 10 == pytest.approx(3)
    assert compute_weights(target_entropy=0.1) == pytest.approx([0.01, 0.01, 0.1, 0.88])
    assert compute_weights(target_entropy=1, max_epochs=100) == pytest.approx(
        [0.25] * 4
    )


def test_sources_meet_token_budget_and_finish_each_epoch_before_repeating(order, rows):
    order_pdf = order.toPandas().fillna({"source": "none"})
    total_tokens = sum(len(row[1].split()) + 1 for row in rows)
    for source, size in SOURCE_SIZES.items():
        source_pdf = order_pdf[order_pdf.source == (source or "none")]
        assert (
            0
            <= source_pdf.n_tokens.sum()
            - round(source_pdf.weight.iloc[0] * total_tokens)
            < 19
        )
        per_epoch = source_pdf.groupby("epoch").doc_id.agg(["size", "nunique"])
        assert (
            list(per_epoch["size"]) == list(per_epoch["nunique"])
            and (per_epoch["size"][:-1] == size).all()
        )
    assert order_pdf.epoch.max() >= 2 and order_pdf.doc_id.nunique() < len(rows)


def test_first_half_matches_target_weights_and_block_offsets_are_contiguous(order):
    order_pdf = (
        order.toPandas().fillna({"source": "none"}).sort_values(["slot", "offset"])
    )
    assert (
        order_pdf.offset
        == order_pdf.groupby("slot").n_tokens.cumsum() - order_pdf.n_tokens
    ).all()
    first_half = order_pdf[
        order_pdf.n_tokens.cumsum() < order_pdf.n_tokens.sum() / 2
    ].groupby("source")
    token_shares = first_half.n_tokens.sum() / first_half.n_tokens.sum().sum()
    assert list(token_shares) == pytest.approx(
        list(first_half.weight.first()), abs=0.02
    )


def test_mixing_order_is_independent_of_partitioning_and_matches_mixed_rows(
    order, rows, many_partitions
):
    docs_df = documents(rows[::-1] + rows[:40], partitions=5)
    assert_same_rows(compute_mixing_order(docs_df, POLICY), order)
    mixed_df = mix_sources(docs_df, POLICY)
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == Counter(
        collect_sorted_rows(order, "doc_id")
    )


def test_mixing_shuffles_documents_once(spark, rows, tmp_path, settings, capsys):
    mixed_df = mix_sources(
        spark.read.parquet(write_documents(tmp_path / "documents.parquet", rows)),
        POLICY,
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mixed_df.explain()
    # One exchange shuffles the documents; the other shuffles the mixing order.
    assert capsys.readouterr().out.count("Exchange ") == 2


def test_mixing_handles_single_source_edge_cases_empty_input_and_invalid_policy():
    order_rows = collect_sorted_rows(
        compute_mixing_order(documents([*make_edge_case_rows(), (None, "no id")])),
        "doc_id",
        "n_tokens",
    )
    assert [n_tokens for _, n_tokens in order_rows] == [3, 1, 1, 1, 2, 2, 2, 2, 60_001]
    assert mix_sources(documents()).isEmpty()
    with pytest.raises(ValueError, match="entropy"):
        MixingPolicy(target_entropy=2)
