"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stintlake.llm import components
from stintlake.llm.components import find_connected_components
from stintlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stintlake.llm.odd_sketch import Similarity, hamming_distances
from tests.building import make_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    words,
)


def apply_random_edits(rng, base_words, num_edits):
    edited_words = list(base_words)
    for index in rng.sample(range(len(base_words)), num_edits):
        edited_words[index] = f"edit{rng.random()}"
    return edited_words


def brute_force_duplicate_groups(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            if tokens
            else set()
        )
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_root, max_root = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def test_groups_match_brute_force_when_buckets_are_tiled(many_partitions):
    rng = Random(1)
    base_words, chain_words, shared_prefix = (
        words(rng, 120),
        words(rng, 100),
        generate_text(rng, 60),
    )
    # Variants near the similarity threshold. Their common original is omitted, so few match a bucket's leader.
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.choice((2, 2, 3, 4))))
        for _ in range(120)
    ]
    texts += [
        " ".join(chain_words := apply_random_edits(rng, chain_words, 2))
        for _ in range(40)
    ]
    texts += [f"{shared_prefix} {generate_text(rng, 12)}" for _ in range(30)]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two",
        "É",
        "é",
        "a b a b a",
        "a b a b a b a",
        *[generate_text(rng, 30)] * 150,
    ]
    threshold_words = [f"w{i}" for i in range(22)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:19]),
        " ".join(threshold_words[4:]),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    groups_df = find_near_duplicate_groups(
        documents(rows), Similarity(3, 0.85), block_bytes=60_000
    )
    assert collect_sorted_rows(
        groups_df, *groups_df.columns
    ) == brute_force_duplicate_groups(rows, 3, 85)


def test_drop_near_duplicates_keeps_null_ids_and_one_copy_of_duplicate_rows():
    text = generate_text(Random(2), 80)
    docs_df = documents(
        [
            (None, text),
            (5, text),
            (5, text),
            (7, f"{text} more"),
            (7, "other text"),
            (8, None),
            (9, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (5,), (8,), (9,)]


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents()).isEmpty()


def test_near_duplicate_is_detected_when_a_shingle_hashes_to_zero():
    config = Similarity(shingle_words=1)
    zero_hash_word = b"auvddlcl"
    assert xxhash.xxh32_intdigest(zero_hash_word) == 0
    text = b" ".join(b"w%d" % i for i in range(200))
    sketches = config.sketch(pa.array([text, b" ".join([text, zero_hash_word])]))
    assert np.equal(*sketches["bands"]).any()
    assert config.estimate(hamming_distances(*sketches["sketch"])) > 0.97


@pytest.mark.parametrize("jaccard", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_jaccard_similarity_accurately(jaccard):
    config = Similarity(shingle_words=1)
    token_lists = [
        [f"{pair_index}-{word_index}" for word_index in range(500)]
        for pair_index in range(40)
    ]
    full_sketches, subset_sketches = (
        np.array(
            config.sketch(
                pa.array([" ".join(tokens[:size]).encode() for tokens in token_lists])
            )["sketch"]
        )
        for size in (500, round(500 * jaccard))
    )
    errors = (
        config.estimate(hamming_distances(full_sketches, subset_sketches)) - jaccard
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.035
    assert (
        hamming_distances(full_sketches, subset_sketches).max() <= config.max_distance
    )


@pytest.mark.parametrize("contract", [components._contract, lambda batches: batches])
def test_connected_components_of_path_and_star_graphs_with_and_without_contraction(
    monkeypatch, contract
):
    monkeypatch.setattr(components, "_contract", contract)
    path = Random(3).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(100, 400)), (7, 7)]
    root_by_node = dict(
        find_connected_components(
            make_dataframe(components.EDGE_SCHEMA, edges), links_per_task=100
        ).collect()
    )
    assert root_by_node == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 400), 1000], 100),
    }
