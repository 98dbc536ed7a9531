"""Finding passages of benchmark items in documents, so that a model is not trained on its own tests."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlake.llm.arrays import concat_ranges, merge_spans, lengths_to_offsets
from stintlake.llm.frames import (
    SPANS_TYPE,
    Columns,
    add_arrow_columns,
    document_key,
    materialize,
    text_bytes,
    temp_column_name,
)
from stintlake.llm.wu_manber import MultiPatternMatcher
from stintlake.operators.ordering import with_running_total

# So much of a benchmark is sent to every task at once. Its search tables are about ten times as large.
BLOCK_BYTES = 8 << 20
# All of ASCII except digits and letters separates words.
SEPARATORS = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_NORMALIZATION_TABLE = re.sub(SEPARATORS, b" ", bytes(range(256)).lower())
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


class _NormalizedTexts:
    """Texts end to end, as their lower-case words with a space on either side of each.

    A run of words with its outer spaces can therefore match only whole words, and never across two texts.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        spaced = [
            b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""])
            for text in texts.to_pylist()
        ]
        self.joined = b"".join(spaced)
        self.spaces = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == ord(" "))
        self.first_spaces = np.searchsorted(
            self.spaces,
            lengths_to_offsets(np.array([len(text) for text in spaced], int)),
        )
        self.counts = np.diff(self.first_spaces) - 1


class _BenchmarkWindows:
    """The windows of some benchmark items, as patterns to search for."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = _NormalizedTexts(items["text"])
        self.item_ids = items["item_id"].to_pylist()
        self.widths = np.minimum(words.counts, window_words)
        counts = np.where(words.counts > 0, words.counts - self.widths + 1, 0)
        self.items = np.repeat(np.arange(len(items)), counts)
        firsts = concat_ranges(words.first_spaces[:-1], counts)
        ends = words.spaces[firsts + self.widths[self.items]] + 1
        self.patterns = MultiPatternMatcher(words.joined, words.spaces[firsts], ends)

    def search(self, texts: pa.Array, earlier: pa.Array) -> Columns:
        """Each text's hits, together with those that ``earlier`` blocks of the benchmark had."""
        words = _NormalizedTexts(texts)
        known = [blocks or () for blocks in earlier.to_pylist()]
        spans = [
            {
                (span["start"], span["end"])
                for block in blocks
                for span in block["hit_spans"]
            }
            for blocks in known
        ]
        item_ids = [
            {item_id for block in blocks for item_id in block["item_ids"]}
            for blocks in known
        ]
        first_spaces = words.first_spaces.tolist()
        for position, window in self.patterns.occurrences(words.joined):
            space = int(words.spaces.searchsorted(position))
            item = self.items[window]
            row = bisect_right(first_spaces, space) - 1
            start = space - first_spaces[row]
            spans[row].add((start, start + int(self.widths[item])))
            item_ids[row].add(self.item_ids[item])
        runs = [merge_spans(own) for own in spans]
        return {
            "n_words": words.counts,
            "n_hit": [sum(end - start for start, end in own) for own in runs],
            "hit_spans": runs,
            "item_ids": [sorted(own - {None}) for own in item_ids],
        }


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[DataFrame]:
    """The distinct items, in at least one block. A block exceeds ``block_bytes`` by less than one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    size = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id"))
    total = items.agg(F.sum(size)).first()[0] or 0
    if total <= block_bytes:
        yield items
        return
    placed = materialize(
        with_running_total(items, "through", size, ["item_id", "text"])
    )
    for first in range(0, total, block_bytes):
        yield placed.filter(F.col("through").between(first + 1, first + block_bytes))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    one_word_in: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search every document for every window of ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item with fewer words is one window, unless it has none. Case in
    A-Z and ASCII punctuation are ignored. Adds ``n_words``, ``hit_spans`` (maximal runs of words inside an
    occurrence), their length ``n_hit``, the sorted ``item_ids`` that occur, and ``contaminated``: whether at least
    one word in ``one_word_in`` is hit.

    Every row is searched by itself, whatever its id. Null and empty texts have no words and are clean. An item id
    is listed once however often it occurs; an item without id still hits. A benchmark of up to ``block_bytes``
    takes one scan and no shuffle. A larger one takes a scan per block, and one join of their hits.
    """

    def searched(rows: DataFrame, block: DataFrame, earlier: Column) -> DataFrame:
        return add_arrow_columns(
            rows,
            _BenchmarkWindows(block.toArrow(), window_words).search,
            _RESULT_SCHEMA,
            text_bytes(),
            earlier,
        )

    last, *others = _iter_benchmark_blocks(benchmark, block_bytes)
    key = temp_column_name()
    known = temp_column_name()
    marked, earlier = docs, F.lit(None).cast(
        f"array<struct<hit_spans: {SPANS_TYPE}, item_ids: array<string>>>"
    )
    if others:
        keyed = docs.select(document_key().alias(key), "text")
        hits = None
        for block in others:
            found = materialize(
                searched(keyed, block, earlier).filter(F.col("n_hit") > 0).drop("text")
            )
            hits = found if hits is None else hits.union(found)
        hits = hits.groupBy(key).agg(
            F.collect_set(F.struct("hit_spans", "item_ids")).alias(known)
        )
        marked, earlier = docs.withColumn(key, document_key()).join(
            materialize(hits), key, "left"
        ), F.col(known)
    contaminated = (F.col("n_hit") > 0) & (
        one_word_in * F.col("n_hit") >= F.col("n_words")
    )
    return (
        searched(marked, last, earlier)
        .withColumn("contaminated", contaminated)
        .drop(key, known)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, one_word_in: int = 20
) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`find_contamination` does not call contaminated."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    judged = find_contamination(packed, benchmark, window_words, one_word_in)
    return judged.filter(~F.col("contaminated")).select("row.*")
