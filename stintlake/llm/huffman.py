"""Length-limited canonical Huffman coding of token ids, with bit-offset checkpoints for random access."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from stintlake.llm.arrays import sliding_8byte_windows, run_start_mask

# A code of this length always fits in a four-byte read starting at the byte that holds its first bit.
MAX_CODE_BITS = 24
# Each decoding table entry stores the code length in its low bits and the token id in the remaining high bits.
LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(ids) > 1 << max_bits:
        raise ValueError(
            f"{len(ids)} ids cannot be coded in {max_bits} bits; at most {MAX_CODE_BITS} are possible"
        )
    ids = ids[np.argsort(counts[ids], kind="stable")]
    leaves = counts[ids]
    merged = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, merged[:-1:2] + merged[1::2]])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        leaf_masks.append(order < len(ids))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class Codebook:
    """A canonical Huffman code built from code lengths. Codes are assigned in ascending order of length, then id.

    A block's *checkpoints* are the bit offsets of every ``stride``-th id.
    """

    def __init__(self, lengths: np.ndarray, stride: int) -> None:
        self.lengths = lengths
        self.stride = stride
        self.width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self.in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]

    @cached_property
    def _table_spans(self) -> np.ndarray:
        """The number of decoding table entries per code, i.e. the ``width``-bit values that have it as a prefix."""
        return 1 << self.width - self.lengths[self.in_order].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self.in_order] = np.cumsum(self._table_spans) - self._table_spans
        return codes << np.uint64(64 - self.width)

    @cached_property
    def _table(self) -> np.ndarray:
        entries = (self.in_order << LENGTH_BITS | self.lengths[self.in_order]).astype(
            np.uint32
        )
        return np.repeat(entries, self._table_spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty block of ids and return its MSB-first bitstream and checkpoints."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("An id has no code")
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # Pack codes by the 32-bit word in which they start; the low 32 bits carry over into the next word.
        shifted = self._codes.take(ids) >> (starts & np.uint64(31))
        packed = np.add.reduceat(
            shifted, np.flatnonzero(run_start_mask(starts >> np.uint64(5)))
        )
        words = np.append(packed >> np.uint64(32), np.uint64(0))
        words[1:] |= packed & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[
            :: self.stride
        ].astype(np.int64)

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Decode positions ``[start, stop)`` of a block. Each step decodes one code per checkpoint cursor."""
        first_checkpoint = start // self.stride
        cursors = checkpoints[first_checkpoint : -(-stop // self.stride)].astype(
            np.uint32
        )
        # Zero-pad the payload because the last cursor may read past its end.
        lookahead = (
            sliding_8byte_windows(payload + bytes(3 * self.stride), ">u8")
            >> np.uint64(32)
        ).astype(np.uint32)
        entries = np.empty((self.stride, len(cursors)), np.uint32)
        for step_entries in entries:
            self._table.take(
                lookahead.take(cursors >> 3) << (cursors & 7) >> 32 - self.width,
                out=step_entries,
                mode="clip",
            )
            cursors += step_entries & (1 << LENGTH_BITS) - 1
        return (entries.T.ravel() >> LENGTH_BITS)[
            start
            - first_checkpoint * self.stride : stop
            - first_checkpoint * self.stride
        ]
