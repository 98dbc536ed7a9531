"""Score documents with count-based language models trained on the whole corpus.

The main model is byte-level prediction by partial matching (PPM), with a word unigram model as a baseline. Once
trained, both assign each term a fixed log probability, so a document's score is a sum over its terms. The models
remain distributed tables: a bounded number of frequent terms is broadcast, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.llm.arrays import find_indices, split_words, segment_sums
from stintlake.llm.frames import Columns, add_arrow_columns, materialize, text_bytes
from stintlake.llm.partial_matching import (
    CountTable,
    log10_probabilities,
    truncate_context,
    text_grams,
)
from stintlake.llm.vocabulary import (
    MAX_BROADCAST_WORD_BYTES,
    Splitter,
    get_most_frequent_terms,
    count_terms_per_slice,
)

MAX_BROADCAST_TERMS = 1 << 19


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))


def compute_ngram_probabilities(
    train_docs: DataFrame, held_out_docs: DataFrame, order: int
) -> DataFrame:
    """Return each n-gram of either input as ``term``, with its total ``count`` and log10 probability (``value``).

    The trie is built from ``train_docs`` only and partitioned by the last two bytes of the context. PPM escapes stay
    within a subtree until they reach the top two levels, which have at most 65,792 nodes and are sent to every task.
    A subtree has at most ``256 ** (order - 1)`` leaves, regardless of corpus size.
    """
    split = partial(text_grams, order=order)
    partial_counts = count_terms_per_slice(train_docs, split, "bigint").withColumn(
        "trained", F.col("count")
    )
    partial_counts = partial_counts.unionByName(
        count_terms_per_slice(held_out_docs, split, "bigint").withColumn(
            "trained", F.lit(0)
        )
    )
    ngrams = materialize(
        partial_counts.groupBy("term").agg(
            F.sum("count").alias("count"), F.sum("trained").alias("trained")
        )
    )
    bigrams = (
        ngrams.filter(F.col("trained") > 0)
        .groupBy(F.col("term").bitwiseAND(0xFFFF))
        .sum("trained")
        .toArrow()
    )
    top_levels = [
        CountTable.summed(
            truncate_context(bigrams[0].to_numpy(), level), bigrams[1].to_numpy()
        )
        for level in (0, 1)
    ]

    def score_subtree(subtree: pa.Table) -> pa.Table:
        terms = subtree["term"].to_numpy()
        train_counts = subtree["trained"].to_numpy()
        leaves = terms[train_counts > 0]
        counts = train_counts[train_counts > 0]
        levels = top_levels + [
            CountTable.summed(truncate_context(leaves, level), counts)
            for level in range(2, order + 1)
        ]
        return subtree.select(["term", "count"]).append_column(
            "value", pa.array(log10_probabilities(terms, levels))
        )

    subtrees = ngrams.withColumn("subtree", F.col("term").bitwiseAND(0xFFFF00)).groupBy(
        "subtree"
    )
    return subtrees.applyInArrow(
        score_subtree, "term bigint, count bigint, value double"
    )


@dataclass(frozen=True)
class _BroadcastTerms:
    """Lookup table of a model's most frequent terms and their values, with the function that splits text into terms."""

    terms: pa.Array
    values: np.ndarray
    split: Splitter

    @classmethod
    def of(cls, model: DataFrame, split: Splitter, limit: int) -> _BroadcastTerms:
        frequent = (
            get_most_frequent_terms(model, limit).select("term", "value").toArrow()
        )
        return cls(
            frequent["term"].combine_chunks(),
            np.append(frequent["value"].to_numpy(), 0),
            split,
        )

    def look_up(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's term count, the summed value of its matched terms, and its unmatched (``rare``) terms."""
        terms, offsets = self.split(texts)
        dict_encoded = terms.dictionary_encode()
        indices = find_indices(self.terms, dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        missing = np.flatnonzero(indices < 0)
        rare_terms = pa.ListArray.from_arrays(
            np.searchsorted(missing, offsets).astype(np.int32), terms.take(missing)
        )
        columns = (
            np.diff(offsets),
            segment_sums(self.values[indices], offsets),
            rare_terms,
        )
        return pa.StructArray.from_arrays(columns, ["size", "value", "rare"])


def _aggregate_rare_terms(
    lookups: DataFrame, column: str, model: DataFrame
) -> DataFrame:
    """Join rare terms to the model, returning the match count and summed value per ``row`` as ``rare_<column>``."""
    rare_terms = lookups.select("row", F.explode(f"{column}.rare").alias("term"))
    totals = F.struct(F.count("*").alias("size"), F.sum("value").alias("value"))
    return materialize(
        rare_terms.join(model.select("term", "value"), "term")
        .groupBy("row")
        .agg(totals.alias(f"rare_{column}"))
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 4,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score every row. A null ``held_out`` is treated as true.

    Both models read a text's words, ASCII-lowercased, followed by one end token. Returns ``doc_id``,
    ``held_out`` and:

    - ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the log10 probability
      under the unigram model with add-one smoothing;
    - ``score``, the log10 probability under PPM with contexts of up to ``order`` bytes, and ``bits_per_byte``, the
      equivalent code length.

    A null or empty text consists of just the end token. Rows are counted and scored independently, regardless of id.
    With no training rows, the baseline is 0 and every byte costs 8 bits. ``max_broadcast_terms`` does not affect the
    result.
    """
    if not 2 <= order <= 6:
        raise ValueError("The order must be from 2 to 6")
    flagged = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    train_docs = flagged.filter(~F.col("held_out"))
    ngrams = materialize(
        compute_ngram_probabilities(train_docs, flagged.filter("held_out"), order)
    )
    words = (
        count_terms_per_slice(train_docs, _split_lowercase_words, "binary")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )
    words = materialize(words).withColumn("value", F.log10(F.col("count") + 1))
    end_tokens, (train_words, distinct_words) = (
        train_docs.count(),
        words.agg(F.sum("count"), F.count("*")).first(),
    )
    train_tokens = (train_words or 0) + end_tokens
    log_total = math.log10(train_tokens + distinct_words + (end_tokens > 0) + 1)

    short_words = words.filter(F.length("term") <= MAX_BROADCAST_WORD_BYTES)
    broadcast_words = _BroadcastTerms.of(
        short_words, _split_lowercase_words, max_broadcast_terms
    )
    broadcast_ngrams = _BroadcastTerms.of(
        ngrams, partial(text_grams, order=order), max_broadcast_terms
    )

    def look_up_terms(texts: pa.Array) -> Columns:
        return {
            "words": broadcast_words.look_up(texts),
            "grams": broadcast_ngrams.look_up(texts),
        }

    lookup_type = "struct<size: bigint, value: double, rare: array<{}>>".format
    schema = f"words {lookup_type('binary')}, grams {lookup_type('bigint')}"
    lookups = add_arrow_columns(flagged, look_up_terms, schema, text_bytes()).drop(
        "text"
    )
    # Materialize the non-deterministic row ids before using them as a join key.
    extra_columns = {
        "row": F.monotonically_increasing_id(),
        "n_shared": F.col("words.size") - F.size("words.rare"),
    }
    lookups = materialize(lookups.withColumns(extra_columns))
    scored = lookups.join(_aggregate_rare_terms(lookups, "words", words), "row", "left")
    scored = scored.join(_aggregate_rare_terms(lookups, "grams", ngrams), "row", "left")

    n_tokens = F.col("words.size") + 1
    log_count_sum = (
        F.col("words.value")
        + F.zeroifnull("rare_words.value")
        + math.log10(end_tokens + 1)
    )
    score = F.col("grams.value") + F.zeroifnull("rare_grams.value")
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (
            F.col("n_shared") + F.zeroifnull("rare_words.size") + int(end_tokens > 0)
        ).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        (-score / math.log10(2) / F.col("grams.size")).alias("bits_per_byte"),
    )
