"""Tests for Huffman coding and token files: optimal code lengths and lossless round trips."""

import os
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stintlake.llm.huffman import Codebook, code_lengths
from stintlake.llm.token_files import read_token_files, write_token_files
from stintlake.llm.tokenizing import Encoder
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@examples(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    valid_candidates = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2**-n for n in candidate) <= 1
    )
    lengths = code_lengths(np.array([0, *counts]), max_bits).astype(int)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert lengths[1:] @ counts == min(
        np.dot(candidate, counts) for candidate in valid_candidates
    )


@examples(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.sampled_from([6, 13, 24]),
    st.data(),
)
def test_decodes_any_block_range_from_checkpoints(token_ids, max_bits, data):
    codebook = Codebook(
        code_lengths(2 ** np.arange(40), max_bits), stride=data.draw(st.integers(1, 20))
    )
    start = data.draw(st.integers(0, len(token_ids) - 1))
    stop = data.draw(st.integers(start, len(token_ids)))
    assert (
        codebook.decode(*codebook.encode(np.array(token_ids)), start, stop).tolist()
        == token_ids[start:stop]
    )


def test_codes_are_canonical_and_oversized_vocabulary_is_rejected():
    payload, checkpoints = Codebook(
        np.array([3, 1, 0, 3, 2], np.uint8), stride=2
    ).encode(np.array([1, 4, 0, 3]))
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )
    with pytest.raises(ValueError, match="cannot be coded"):
        code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, settings, name, by_words
):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 200)))
        for doc_id in rng.sample(range(-50, 500), 120)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (None, "No id ~ a~ ~~"),
        (600, "It's <|endoftext|>x é ́e ΣΑΣ \x1c3.14\x85\n"),
    ]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    encoder = Encoder.from_file(get_tokenizer_path(name), by_words, max_words=500)
    write_token_files(
        documents(rows),
        str(tmp_path),
        encoder,
        end_id=2,
        block_ids=1000,
        part_bytes=150_000,
    )

    tokenizer, rows = Tokenizer.from_file(get_tokenizer_path(name)), in_order(rows)
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    start_offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (start, row[0], len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, token_ids, start in zip(rows, ids_per_doc, start_offsets)
    ]
    assert (
        collect_sorted_rows(
            read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
        )
        == expected
    )
    payload_bytes = (
        spark.read.parquet(f"{tmp_path}/blocks")
        .agg(F.sum(F.length("payload")))
        .first()[0]
    )
    assert payload_bytes < 1.1 * sum(map(len, ids_per_doc))


def test_case_and_punctuation_variants_of_a_word_are_encoded_once(monkeypatch):
    encoder = Encoder.from_file(get_tokenizer_path(), by_words=True, fold=True)
    encoded_words = []
    original_in_groups = encoder._in_groups
    monkeypatch.setattr(
        encoder,
        "_in_groups",
        lambda words: encoded_words.extend(words) or original_in_groups(words),
    )
    encoder.encode(pa.array(["Tyre tyre, TYRE! Café, café!".encode()]))
    assert sorted(encoded_words) == ["!", ",", "café", "tyre"]


def test_folding_preserves_token_ids():
    # Build synthetic texts from fragments that are edge cases for case folding and word splitting.
    fragments = [
        *"aZJIsSéÉßÿ×÷İΣ.,;:!?'~-3   \n\0\x85\xa0\u030c\u0307",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    encoder = Encoder.from_file(get_tokenizer_path(), by_words=True, fold=True)
    for batch in ([""], texts):
        batch_ids, offsets = encoder.encode(pa.array([text.encode() for text in batch]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(batch_ids, offsets[1:-1])
        ] == expected


def test_empty_and_single_token_inputs_round_trip_and_corruption_is_detected(
    spark, tmp_path
):
    encoder = Encoder.from_file(get_tokenizer_path(), by_words=True)
    for subdir, rows in (("none", []), ("one", [(1, None)])):
        write_token_files(documents(rows), f"{tmp_path}/{subdir}", encoder, end_id=2)
        assert collect_sorted_rows(
            read_token_files(spark, f"{tmp_path}/{subdir}"), "ids"
        ) == [(b"\2\0\0\0",)] * len(rows)
    # Write a copy with a deliberately corrupted payload.
    corrupted_df = spark.read.parquet(f"{tmp_path}/one/blocks").withColumn(
        "payload", F.lit(b"?")
    )
    corrupted_df.write.parquet(f"{tmp_path}/damaged/blocks")
    (tmp_path / "damaged/codebook.json").write_bytes(
        (tmp_path / "one/codebook.json").read_bytes()
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, f"{tmp_path}/damaged").collect()
