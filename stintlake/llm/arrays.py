"""NumPy and Arrow helpers for the batches of texts that a task works on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2 ** 64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose ``sizes`` add up to at most ``limit`` plus their last item."""
    bins = (np.cumsum(sizes) - sizes) // limit
    cuts = [*np.flatnonzero(run_start_mask(bins)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it is the first or differs from the row before in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + length)`` for every pair, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, uncopied, and each text's offsets in them."""
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_8byte_windows(data: bytes | np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """For every position, the eight bytes that start there as one number. Zeros follow the end."""
    return np.ndarray(len(data), dtype, bytes(data) + bytes(8), strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers whose high bits depend on all of their bits."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, as bytes, and each text's offsets among them."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = pieces.flatten().view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]


def find_indices(known: pa.Array, distinct: pa.Array) -> np.ndarray:
    """The place of each of some ``distinct`` values among the many ``known`` ones, or -1.

    The hash table is built on the few, so it stays small.
    """
    places = np.full(len(distinct) + 1, -1, np.int32)
    places[pc.index_in(known, value_set=distinct).fill_null(-1).to_numpy()] = np.arange(
        len(known), dtype=np.int32
    )
    return places[:-1]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``, zero for an empty one."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that these ``(start, end)`` spans cover, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs
