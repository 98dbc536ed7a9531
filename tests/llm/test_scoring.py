"""Tests for language model scoring against pure-Python reference models."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stintlake.llm.partial_matching import (
    CountTable,
    log10_probabilities,
    truncate_context,
    text_grams,
)
from stintlake.llm.scoring import score_documents
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def count_ngrams(text, order):
    data = b"\n" * order + b" ".join(tokenize(text)[:-1]) + b"\n"
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def probability(context_counts, context, symbol):
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        symbol_counts = {
            candidate: count
            for candidate, count in context_counts[context[start:]].items()
            if candidate not in excluded
        }
        if symbol in symbol_counts:
            return (
                escape_prob
                * symbol_counts[symbol]
                / (sum(symbol_counts.values()) + len(symbol_counts))
            )
        if symbol_counts:
            escape_prob *= len(symbol_counts) / (
                sum(symbol_counts.values()) + len(symbol_counts)
            )
        excluded |= symbol_counts.keys()
    return escape_prob / (256 - len(excluded))


@pytest.mark.parametrize(("order", "max_shared_terms"), [(4, 1 << 19), (2, 40)])
def test_scores_match_reference_models_regardless_of_max_shared_terms(
    order, max_shared_terms
):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 90)).title()) for doc_id in range(60)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, "Unseen ÿ"),
        rows[1],
        (61, "w" * 300),
        (63, "w" * 300 + " Zq"),
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    context_counts = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), count in count_ngrams(text, order).items():
            for start in range(order + 1):
                context_counts[context[start:]][symbol] += count

    def build_expected_row(doc_id, text):
        tokens = tokenize(text)
        train_tokens = token_counts.total()
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (train_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        ppm_score = sum(
            count * math.log10(probability(context_counts, *ngram))
            for ngram, count in count_ngrams(text, order).items()
        )
        n_known = sum(token in token_counts for token in tokens)
        return (
            doc_id,
            not (doc_id or 0) % 3,
            len(tokens),
            n_known,
            train_tokens,
            pytest.approx(base_score),
            pytest.approx(ppm_score),
        )

    scored_df = score_documents(
        documents(rows), F.col("doc_id") % 3 == 0, order, max_shared_terms
    )
    assert collect_sorted_rows(scored_df, *scored_df.columns[:-1]) == [
        build_expected_row(*row) for row in in_order(rows)
    ]


@pytest.mark.parametrize("context", [b"ka ", b"ren", b"?ka", b"???", b"\n\n\n"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = text_grams(pa.array([generate_text(Random(2), 300).encode()]), 3)[
        0
    ].to_numpy()
    count_tables = [
        CountTable.summed(truncate_context(ngrams, order), np.ones(len(ngrams)))
        for order in range(4)
    ]
    next_byte_ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert (
        10 ** log10_probabilities(next_byte_ngrams, count_tables)
    ).sum() == pytest.approx(1)


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_rows():
    untrained_df = score_documents(documents([(1, "two words")]), F.lit(True))
    assert collect_sorted_rows(
        untrained_df, "n_known", "train_tokens", "base_score", "bits_per_byte"
    ) == [(0, 0, 0, pytest.approx(8))]
    assert score_documents(documents(), F.lit(False)).isEmpty()
