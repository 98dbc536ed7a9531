"""Multi-pattern search for byte strings (Wu and Manber, 1994).

The search slides a window the length of the shortest pattern and inspects only its last block. A shift table gives
how far the window can advance without missing a match. When the shift is zero, the block's hash selects a bucket of
patterns, and those whose prefix also matches the window are verified against the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stintlake.llm.arrays import GOLDEN_RATIO_64, sliding_8byte_windows

# Patterns are grouped into classes at these lengths, so that a few short ones do not limit the shifts of the rest.
LENGTH_CLASSES = (8, 24)
TABLE_BITS = 22
MAX_WINDOW_BYTES = 128
# The text is split into segments, whose cursors all advance in one vectorized step.
SEGMENT_BYTES = 1024


class _ShiftTable:
    """The shift table and hash buckets for one pattern length class."""

    def __init__(
        self,
        blocks: np.ndarray,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
        min_length: int,
    ) -> None:
        self.window = min(min_length, MAX_WINDOW_BYTES)
        block_bytes = min((self.window + 1) // 2, 8)
        self.mask = np.uint64((1 << 8 * block_bytes) - 1)
        self.last_block = self.window - block_bytes
        self.shifts = np.full(1 << TABLE_BITS, self.last_block + 1, np.uint8)
        for position in range(self.last_block + 1):
            self.shifts[self._hash(blocks[starts + position])] = (
                self.last_block - position
            )
        keys = self._bucket_keys(blocks, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = pattern_ids[order]

    def candidates(self, blocks: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Yield each position where a pattern may start, with the ids of the candidate patterns."""
        end = len(blocks) - self.window + 1
        cursors = np.arange(0, end, SEGMENT_BYTES)
        limits = np.minimum(cursors + SEGMENT_BYTES, end)
        while len(cursors):
            shifts = self.shifts[self._hash(blocks[cursors + self.last_block])]
            hits = cursors[shifts == 0]
            keys = self._bucket_keys(blocks, hits)
            lows = np.searchsorted(self.keys, keys)
            highs = np.searchsorted(self.keys, keys, side="right")
            for position, low, high in np.stack([hits, lows, highs], axis=1)[
                lows < highs
            ].tolist():
                yield position, self.numbers[low:high].tolist()
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (
            (blocks & self.mask) * GOLDEN_RATIO_64 >> np.uint64(64 - TABLE_BITS)
        ).view(np.int64)

    def _bucket_keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the hashes of each window's last block (the bucket) and first block (the prefix) into one key."""
        return self._hash(blocks[starts + self.last_block]) << TABLE_BITS | self._hash(
            blocks[starts]
        )


class MultiPatternMatcher:
    """A matcher for the non-empty byte patterns ``source[start:end]``. Patterns may overlap or be duplicates."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        self.source = source
        self.starts = starts
        self.ends = ends
        blocks = sliding_8byte_windows(source)
        lengths = ends - starts
        classes = np.digitize(lengths, LENGTH_CLASSES)
        ids_by_class = (
            np.flatnonzero(classes == length_class)
            for length_class in np.unique(classes)
        )
        self.tables = [
            _ShiftTable(blocks, starts[ids], ids, int(lengths[ids].min()))
            for ids in ids_by_class
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the position and pattern id of every match, including overlapping ones, in no particular order."""
        blocks = sliding_8byte_windows(text)
        for table in self.tables:
            for position, pattern_ids in table.candidates(blocks):
                for pattern_id in pattern_ids:
                    if text.startswith(
                        self.source[self.starts[pattern_id] : self.ends[pattern_id]],
                        position,
                    ):
                        yield position, pattern_id
