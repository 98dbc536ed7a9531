"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintlake.llm.arrays import lengths_to_offsets
from stintlake.llm.decontamination import drop_contaminated, find_contamination
from stintlake.llm.wu_manber import MultiPatternMatcher
from tests.building import make_dataframe
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 2400), st.integers(1, 200)), max_size=8),
    st.integers(0, 9),
)
def test_matcher_finds_all_occurrences(pattern_spans, seed):
    text = bytes(Random(seed).choices(b"ab\0", k=500)) * 5
    patterns = [text[start : start + length] for start, length in pattern_spans] + [
        b"absent" * 5
    ]
    offsets = lengths_to_offsets(np.array([len(pattern) for pattern in patterns]))
    matches = MultiPatternMatcher(
        b"".join(patterns), offsets[:-1], offsets[1:]
    ).occurrences(text)
    candidates = (
        (start, pattern_id)
        for start in range(len(text))
        for pattern_id in range(len(patterns))
    )
    assert sorted(matches) == [
        (start, pattern_id)
        for start, pattern_id in candidates
        if text.startswith(patterns[pattern_id], start)
    ]


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(doc_id, text, items):
    doc_words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_contamination_matches_brute_force_regardless_of_block_size(block_bytes):
    rng = Random(1)
    items = [(item_id, generate_text(rng, 30)) for item_id in range(7, 12)]
    items += [
        (1, "Solo"),
        (2, "three short words"),
        (3, ""),
        (4, None),
        (None, "lost id"),
        (20, items[0][1]),
        items[1],
    ]
    rows = [
        (100, "SOLO, three-short_words!"),
        (101, "solos three short"),
        (102, "words lost id"),
        (None, "solo"),
    ]
    rows += [
        (103, "solo" + " x" * 19),
        (104, "solo" + " x" * 20),
        (104, "solo" + " x" * 20),
        *make_edge_case_rows(),
    ]
    for doc_id in range(40):
        excerpts = [
            rng.choice(items[:5])[1].split()[rng.randint(0, 9) :][: rng.randint(11, 18)]
            for _ in "ab"
        ]
        rows.append(
            (
                doc_id,
                ", ".join(
                    [*excerpts[0], *words(rng, rng.randint(0, 500)), *excerpts[1]]
                ),
            )
        )
    result_df = find_contamination(
        documents(rows),
        make_dataframe(BENCHMARK_SCHEMA, items),
        block_bytes=block_bytes,
    )
    expected = in_order(brute_force_contamination(*row, items) for row in rows)
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_drops_only_contaminated_rows_and_handles_empty_inputs():
    docs_df = documents([(1, "a test question"), (2, "a test"), (3, None)])
    benchmark_rows = [(1, "Test question?")]
    clean_df = drop_contaminated(
        docs_df, make_dataframe(BENCHMARK_SCHEMA, benchmark_rows)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "n_hit") == [
        (2, "extra"),
        (3, "extra"),
    ]
    assert drop_contaminated(docs_df, make_dataframe(BENCHMARK_SCHEMA, [])).count() == 3
    assert drop_contaminated(
        documents(), make_dataframe(BENCHMARK_SCHEMA, benchmark_rows)
    ).isEmpty()
