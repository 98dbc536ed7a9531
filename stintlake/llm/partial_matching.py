"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion (Moffat, 1990).

Each n-gram is a context followed by the predicted byte, packed into one integer with that byte least significant.
The trie is stored by level: level k holds the sorted n-grams with a k-byte context, and their counts. A node's parent
is the same n-gram without its oldest byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stintlake.llm.arrays import sliding_8byte_windows, lengths_to_offsets

# Whitespace is normalized to single spaces, so this byte is free to mark the start and end of a text.
BOUNDARY = b"\n"


class CountTable(NamedTuple):
    """A lookup table from sorted, distinct keys to counts."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, values: np.ndarray) -> CountTable:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, values))

    def at(self, query_keys: np.ndarray) -> np.ndarray:
        """Look up the values of ``query_keys``, returning zero for missing keys."""
        indices = np.searchsorted(self.keys, query_keys)
        return np.where(
            np.append(self.keys, -1)[indices] == query_keys,
            np.append(self.values, 0)[indices],
            0,
        )


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram's context to its last ``order`` bytes."""
    return ngrams & (1 << 8 * (order + 1)) - 1


def text_grams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased n-gram for every byte and end-of-text marker, and each text's offsets into them."""
    padded = [
        BOUNDARY * order + b" ".join(text.lower().split()) + BOUNDARY
        for text in texts.to_pylist()
    ]
    ngrams = np.concatenate(
        [sliding_8byte_windows(text, ">u8")[:-order] for text in padded],
        dtype=np.uint64,
    )
    ngrams >>= np.uint64(8 * (7 - order))
    return pa.array(ngrams.view(np.int64)), lengths_to_offsets(
        np.array([len(text) - order for text in padded])
    )


def log10_probabilities(ngrams: np.ndarray, levels: Sequence[CountTable]) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte in its context, given trie ``levels`` from order 0 up.

    If the byte is unseen in a context, the model escapes to the parent context, with an escape count equal to the
    number of distinct bytes seen. Those bytes are then excluded from the parent's distribution.
    """
    log_probs = np.zeros(len(ngrams))
    is_unresolved = np.ones(len(ngrams), bool)
    excluded_count = excluded_bytes = np.zeros(len(ngrams))
    for order in reversed(range(len(levels))):
        level = levels[order]
        truncated = truncate_context(ngrams, order)
        level_contexts = level.keys >> 8
        context = truncated >> 8
        count = level.at(truncated)
        total = CountTable.summed(level_contexts, level.values).at(context)
        seen_bytes = CountTable.summed(level_contexts, np.ones(len(level_contexts))).at(
            context
        )
        escape_count = seen_bytes - excluded_bytes
        is_active = is_unresolved & (escape_count > 0)
        probs = (
            np.where(count > 0, count, escape_count)[is_active]
            / (total - excluded_count + escape_count)[is_active]
        )
        log_probs[is_active] += np.log10(probs)
        is_unresolved &= count == 0
        excluded_bytes = seen_bytes
        if order:
            excluded_count = CountTable.summed(
                level_contexts,
                levels[order - 1].at(truncate_context(level.keys, order - 1)),
            ).at(context)
    log_probs[is_unresolved] -= np.log10(256 - excluded_bytes[is_unresolved])
    return log_probs
