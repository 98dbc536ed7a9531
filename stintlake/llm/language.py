"""Language identification with a byte-level GRU whose per-byte probabilities are mean-pooled over each document."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.llm.arrays import concat_ranges, lengths_to_offsets
from stintlake.llm.frames import Columns, add_arrow_columns, text_bytes
from stintlake.llm.recurrent import PAD, BidirectionalGRU, train

UNDETERMINED = "und"
# Inference runs on batches of fixed-size windows, so a long text needs no more memory or steps per byte than a short
# one. Each window includes context on both sides to warm up the hidden state at its edges.
WINDOW_BYTES = 320
CONTEXT_BYTES = 16
WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class Training:
    """Model size and training hyperparameters.

    Training uses one excerpt from each of at most ``max_documents`` labelled documents. Documents are sampled by
    hash, in roughly equal numbers from the ``max_languages`` most frequent labels.
    """

    max_documents: int = 8192
    max_languages: int = 256
    excerpt_bytes: int = 512
    units: int = 8
    steps: int = 300
    batch_size: int = 64
    unrolled_bytes: int = 64
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each class. Both are absent if there was no labelled training data."""

    languages: tuple[str, ...]
    network: BidirectionalGRU | None

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        tokens, starts, lengths = _encode_with_padding(
            texts, WINDOW_BYTES + CONTEXT_BYTES
        )
        counts = -(-lengths // WINDOW_BYTES)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        window_starts = (
            starts[text_ids]
            + WINDOW_BYTES * concat_ranges(np.zeros_like(counts), counts)
            - CONTEXT_BYTES
        )
        windows = sliding_window_view(tokens, WINDOW_BYTES + 2 * CONTEXT_BYTES)
        inner = slice(CONTEXT_BYTES, -CONTEXT_BYTES)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_ids), WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            batch = np.ascontiguousarray(windows[window_starts[batch_slice]].T)
            probs = self.network.probabilities(batch)[inner]
            probs *= (batch[inner] != PAD)[:, None]
            np.add.at(totals, text_ids[batch_slice], probs.sum(axis=0).T)
        return totals / np.maximum(lengths, 1)[:, None]


def _encode_with_padding(
    texts: list[bytes], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one array of ASCII-lowercased byte tokens, padded around each text, and the texts' starts and lengths."""
    lengths = np.array([len(text) for text in texts])
    starts = padding + lengths_to_offsets(lengths + padding)
    tokens = np.full(starts[-1], PAD, np.int16)
    for start, text in zip(starts, texts):
        tokens[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return tokens, starts[:-1], lengths


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_excerpts(docs: DataFrame, config: Training) -> list[tuple[str, bytes]]:
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter())
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(config.max_languages)
        .collect()
    )
    if not counts:
        return []
    lang_count = F.try_element_at(
        F.create_map(*(F.lit(value) for row in counts for value in row)), F.col("lang")
    )
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(config.seed)), 1)
    num_offsets = F.greatest(
        F.octet_length("text") - config.excerpt_bytes + 1, F.lit(1)
    )
    excerpt = F.substring(
        text_bytes(), (doc_hash % num_offsets + 1).cast("int"), config.excerpt_bytes
    )
    # Stratify by language: a uniform hash scaled by the language's row count is below n for about n of its documents.
    candidates = labelled.select(
        (doc_hash / 2.0**63 * lang_count).alias("priority"),
        "lang",
        excerpt.alias("excerpt"),
    )
    within_quota = candidates.filter(
        F.col("priority") < config.max_documents / len(counts)
    )
    sample = within_quota.orderBy(*candidates.columns).limit(config.max_documents)
    table = sample.toArrow()
    return list(zip(table["lang"].to_pylist(), table["excerpt"].to_pylist()))


def train_language_model(
    docs: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a bounded sample of labelled rows that contain a letter."""
    sample = _sample_excerpts(docs, config)
    if not sample:
        return LanguageModel((), None)
    languages = tuple(sorted({language for language, _ in sample}))
    labels = np.array([languages.index(language) for language, _ in sample])
    tokens, starts, lengths = _encode_with_padding(
        [excerpt for _, excerpt in sample], config.unrolled_bytes
    )
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    rng = np.random.default_rng(config.seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            rows = rng.choice(len(labels), config.batch_size, p=sampling_probs)
            window_starts = starts[rows] + rng.integers(
                np.maximum(lengths[rows] - config.unrolled_bytes, 0) + 1
            )
            yield tokens[
                window_starts + np.arange(config.unrolled_bytes)[:, None]
            ], labels[rows]

    network = BidirectionalGRU.untrained(config.units, len(languages), rng)
    train(
        network,
        generate_batches(),
        np.linspace(config.learning_rate, 0, config.steps, endpoint=False).tolist(),
    )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its mean-pooled probability.

    Reads only the text, row by row, with no shuffle. Texts that are null or contain no letters get ``und`` and a
    score of 0, as do all texts if the model has no languages. Ties are broken by language name.
    """
    if model.network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(texts: pa.Array) -> Columns:
        probs = model.pooled(texts.to_pylist())
        scores = np.minimum(probs.max(axis=1), 1)
        predictions = zip(probs.argmax(axis=1), scores)
        names = [
            model.languages[label] if score else UNDETERMINED
            for label, score in predictions
        ]
        return {"lang_pred": names, "score": scores}

    input_bytes = F.when(_has_letter(), text_bytes()).otherwise(F.lit(b""))
    return add_arrow_columns(
        docs, predict, "lang_pred string, score double", input_bytes
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score`` and, if given, is one of ``languages``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are filtered out.
    """
    if model.network is None:
        return docs.filter(_has_letter())
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return scored.filter(
        F.col("lang_pred").isin(*sorted(allowed)) & (F.col("score") >= min_score)
    ).select("row.*")
