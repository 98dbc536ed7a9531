"""Temperature-based mixing: rebalance the sources of a corpus and build a training order with those proportions.

A source with share p of the tokens gets a weight proportional to ``p ** exponent`` and that fraction of the token
budget. Its documents are hash-partitioned into blocks. Each epoch (one pass over the source) takes the blocks in a
new random order until the budget is exhausted. Blocks from all sources are then interleaved by the fraction of
their source's budget consumed, so any long range of the order matches the target weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlake.llm.frames import (
    document_key,
    salted_join,
    materialize,
    temp_column_name,
)
from stintlake.operators.ordering import with_row_numbers, with_running_total

BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixingPolicy:
    """Settings that control how strongly source proportions are flattened.

    The exponent decreases from 1 until the weights reach ``target_entropy``, as a fraction of the entropy of uniform
    weights, or until the smallest source would be repeated more than ``max_epochs`` times. ``budget_tokens``
    defaults to the corpus size and is capped at what ``max_epochs`` allows.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 1 << 15
    seed: int = 0

    def __post_init__(self) -> None:
        limits = (
            self.max_epochs,
            self.block_tokens,
            1 if self.budget_tokens is None else self.budget_tokens,
        )
        if not 0 <= self.target_entropy <= 1 or min(limits) <= 0:
            raise ValueError(
                "The target entropy must lie in [0, 1]; epochs, budget and block size must be positive"
            )


def _bisect_max_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the largest exponent in [0, 1] up to which ``predicate`` is true, or 0 if it is never true."""
    low, high = 0.0, 1.0
    if predicate(high):
        return high
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return low


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: float, policy: MixingPolicy
) -> float:
    """Find the policy's exponent by bisection, given the distinct ``sizes`` in tokens and their ``source_counts``."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def meets_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(
            source_counts @ (weights * np.log(weights))
        ) >= policy.target_entropy * np.log(source_counts.sum())

    def exceeds_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() > policy.max_epochs

    return max(
        _bisect_max_exponent(meets_target_entropy),
        _bisect_max_exponent(exceeds_max_epochs),
    )


def allocate_source_budgets(
    source_sizes: DataFrame, policy: MixingPolicy = MixingPolicy()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a DataFrame of ``source_tokens`` with one row per source.

    Only the distinct sizes are collected to the driver. For N tokens there are fewer than sqrt(2N) of them,
    regardless of the number of sources.
    """
    histogram = (
        source_sizes.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    total_tokens = float(source_counts @ sizes)
    budget = min(policy.budget_tokens or total_tokens, policy.max_epochs * total_tokens)
    exponent = (
        choose_exponent(sizes, source_counts, budget, policy) if total_tokens else 1.0
    )
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(float(source_counts @ sizes**exponent))
    )
    source_budget = F.round(weight * budget).cast("long")
    return source_sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": source_budget}
    )


def _schedule_blocks(block_docs: DataFrame, policy: MixingPolicy) -> DataFrame:
    """Return one row per scheduled block and ``epoch``, with its ``slot`` and remaining source budget (``left``)."""
    blocks = block_docs.groupBy("origin", "block", "source_tokens", "budget").agg(
        F.sum("n_tokens").alias("tokens")
    )
    epochs = F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("source_tokens")) - 1)
    schedule = blocks.filter(F.col("budget") > 0).withColumn("epoch", F.explode(epochs))
    schedule = materialize(
        schedule.withColumn(
            "draw", F.xxhash64("origin", "block", "epoch", F.lit(policy.seed))
        )
    )
    schedule = with_running_total(
        schedule, "through", F.col("tokens"), ["epoch", "draw", "block"], ["origin"]
    )
    consumed = F.col("through") - F.col("tokens")
    progress = (consumed + F.least("through", "budget")) / 2 / F.col("budget")
    remaining = F.col("budget") - consumed
    in_budget = schedule.filter(remaining > 0).select(
        "origin", "block", "epoch", remaining.alias("left"), progress.alias("progress")
    )
    return with_row_numbers(
        materialize(in_budget), "slot", ["progress", "origin"]
    ).drop("progress")


def _key() -> Column:
    return document_key().withField("source", F.col("source"))


def _build_mixing_plan(
    docs: DataFrame, policy: MixingPolicy, token_count: Column | None
) -> DataFrame:
    n_tokens = (
        F.regexp_count("text", F.lit(r"\S+")) + 1
        if token_count is None
        else token_count
    )
    doc_sizes = docs.select(
        _key().alias("key"),
        F.greatest(n_tokens.cast("long"), F.lit(1)).alias("n_tokens"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("key").agg(F.max("n_tokens").alias("n_tokens"))
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = doc_sizes.withColumn("origin", F.struct("key.source"))
    source_sizes = materialize(
        doc_sizes.groupBy("origin").agg(
            F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("count")
        )
    )
    block_docs = salted_join(
        doc_sizes,
        allocate_source_budgets(source_sizes, policy).drop("count"),
        "origin",
        "key",
        counts=source_sizes,
    )
    block = F.pmod(
        F.xxhash64(F.lit(policy.seed), "key"),
        F.ceil(F.col("source_tokens") / policy.block_tokens),
    )
    block_docs = materialize(block_docs.withColumn("block", block))

    scheduled = block_docs.join(
        _schedule_blocks(block_docs, policy), ["origin", "block"]
    )
    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        F.xxhash64("slot", "key"), "key"
    )
    scheduled = scheduled.withColumn(
        "offset", F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    )
    in_budget = scheduled.filter(F.col("offset") < F.col("left"))
    return in_budget.select(
        "key", "n_tokens", "epoch", "slot", "offset", "weight", "exponent"
    )


def compute_mixing_order(
    docs: DataFrame,
    policy: MixingPolicy = MixingPolicy(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per document occurrence, to be sorted by ``slot`` (1-based block position) and token ``offset``.

    Also returns ``doc_id``, ``source``, ``n_tokens``, ``epoch``, the source's ``weight`` and the ``exponent``. A
    source exceeds its budget by less than one document, and repeats no document until all of them have been used.

    ``token_count`` defaults to the word count plus one end token. Every document counts as at least one token, even
    if null or empty. A null source is treated as a separate source. Rows are deduplicated by id, text and source,
    and ids may be null. The order depends only on the rows and the seed. The text column is never shuffled.
    """
    return (
        _build_mixing_plan(docs, policy, token_count)
        .select("key.doc_id", "key.source", "*")
        .drop("key")
    )


def mix_sources(
    docs: DataFrame,
    policy: MixingPolicy = MixingPolicy(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per occurrence in :func:`compute_mixing_order`."""
    key_col = temp_column_name()
    sampled_keys = materialize(
        _build_mixing_plan(docs, policy, token_count).select(
            F.col("key").alias(key_col)
        )
    )
    return (
        docs.withColumn(key_col, _key())
        .dropDuplicates([key_col])
        .join(sampled_keys, key_col)
        .drop(key_col)
    )
