"""Tests for repeated substring removal against a brute-force sliding-window implementation."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintlake.llm import repeats
from stintlake.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeat_positions,
    build_suffix_array,
    encode_with_sentinel,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=150).map(bytes),
    st.integers(1, 4),
    st.integers(1, 70),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(
    pattern, num_copies, limit
):
    data = pattern * num_copies
    symbols = encode_with_sentinel(np.frombuffer(data, np.uint8))
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert build_lcp_array(symbols, suffix_array, limit).tolist() == expected


def test_find_repeat_positions_ignores_ineligible_positions():
    data = np.frombuffer(b"abcabcabcab", np.uint8)
    assert find_repeat_positions(
        data, np.isin(np.arange(11), [1, 3, 4, 6, 7]), 3
    ).tolist() == [4, 6, 7]


def brute_force_remove_repeats(rows, window_size):
    seen_windows, cleaned_rows = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen_windows:
                removed_mask[start : start + window_size] = True
            seen_windows.add(data[start : start + window_size])
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        cleaned_rows.append(
            (
                doc_id,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
                list(zip(span_bounds[::2], span_bounds[1::2])),
            )
        )
    return cleaned_rows


@pytest.mark.parametrize(
    ("length", "max_route_bytes"),
    [(100, repeats.MAX_ROUTE_BYTES), (100, 500), (30, 5000)],
)
def test_remove_repeats_matches_brute_force_regardless_of_sharding(
    length, max_route_bytes, monkeypatch, many_partitions
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 8000)
    rng = Random(length)
    passage = generate_text(rng, 80)
    phrase = generate_text(rng, 30)[:60]
    long_text = generate_text(rng, 4000)
    texts = [
        f"{generate_text(rng, 20)}{passage[rng.randint(0, 90) :]}{generate_text(rng, 20)}"
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(rng, 30)}{phrase}{rng.choice('ab') * rng.randint(0, 60)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        long_text,
        f"{long_text[:9000]}!{long_text[9000:]}",
        passage.upper(),
        "é" * 200,
        "è" + "é" * 70,
        *[passage] * 40,
    ]
    min_repeat = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
    texts += [
        f"1{min_repeat}2",
        f"3{min_repeat}4",
        f"5{min_repeat[1:]}6",
        min_repeat[: length // 2],
        min_repeat[length // 2 :],
        min_repeat,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    cleaned_df = repeats.remove_repeats(documents(rows), length, max_route_bytes)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept_bytes", "removed_spans"
    ) == brute_force_remove_repeats(rows, length)


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged():
    text = "a sentence that is long enough é"
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f"{text[:-1]}è"),
        (2, "another text, same id"),
        (3, None),
    ]
    assert collect_sorted_rows(
        repeats.remove_repeats(documents(rows), 12), "doc_id", "text", "n_bytes"
    ) == [
        (None, text, 33),
        (1, text, 33),
        (1, text, 33),
        (2, "another text, same id", 21),
        (2, "�", 33),
        (3, None, 0),
    ]


def test_empty_input_returns_no_rows():
    assert repeats.remove_repeats(documents()).isEmpty()
