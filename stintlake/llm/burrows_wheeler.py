"""Repeated substring detection in a byte array, using its suffix array and Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward extension of suffix
array intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). Stopping at the minimum repeat length leaves exactly
the adjacent suffixes whose LCP is at least that long, regardless of the full length of the match.
"""

from __future__ import annotations

import numpy as np

from stintlake.llm.arrays import concat_ranges, run_start_mask


def encode_with_sentinel(data: np.ndarray) -> np.ndarray:
    """Encode each byte as its 1-based dense rank among the values present, and append a 0 sentinel."""
    ranks = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    return np.append(ranks[data], np.uint16(0))


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least their first ``depth`` symbols, using prefix doubling."""
    size = len(symbols)
    position_bits = (size - 1).bit_length()
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, max(ranks_per_key, 2)):
            keys <<= rank_bits
            keys[: max(size - step * prefix_length, 0)] |= ranks[step * prefix_length :]
        prefix_length *= max(ranks_per_key, 2)
        if ranks_per_key >= 2:
            # Packing the start position into the key and sorting directly is several times faster than argsort.
            keys = np.sort(keys << position_bits | np.arange(size))
            order = keys & (1 << position_bits) - 1
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys)) - 1


class BurrowsWheelerTransform:
    """A run-length encoded Burrows-Wheeler transform that supports backward extension."""

    def __init__(self, symbols: np.ndarray, suffix_array: np.ndarray) -> None:
        bwt = symbols[suffix_array - 1]
        is_run_start = run_start_mask(bwt)
        self.run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self.starts = np.flatnonzero(is_run_start).astype(np.int32)
        self.ends = np.append(self.starts[1:], np.int32(len(symbols)))
        runs_by_symbol = np.argsort(bwt[self.starts], kind="stable")
        # The LF mapping keeps a run's rows contiguous, so one shift per run is enough.
        self.shifts = np.empty_like(self.starts)
        self.shifts[runs_by_symbol] = (
            np.cumsum((self.ends - self.starts)[runs_by_symbol])
            - self.ends[runs_by_symbol]
        )
        # Link each run to the previous and next runs of the same symbol.
        successor_indices = np.flatnonzero(
            ~run_start_mask(bwt[self.starts[runs_by_symbol]])
        )
        self.previous, self.next = np.full_like(self.starts, -1), np.full_like(
            self.starts, len(self.starts)
        )
        self.previous[runs_by_symbol[successor_indices]] = runs_by_symbol[
            successor_indices - 1
        ]
        self.next[runs_by_symbol[successor_indices - 1]] = runs_by_symbol[
            successor_indices
        ]

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to the intervals of all their one-symbol backward extensions that occur.

        Each new interval starts at the first run of its symbol in the original interval and ends at the last.
        """
        first_run = self.run_of[lows]
        last_run = self.run_of[highs - 1]
        run_counts = last_run - first_run + 1
        runs = concat_ranges(first_run, run_counts)
        interval_ids = np.repeat(np.arange(len(lows)), run_counts)
        first_idx = np.flatnonzero(self.previous[runs] < first_run[interval_ids])
        last_idx = np.flatnonzero(self.next[runs] > last_run[interval_ids])
        new_lows = (
            np.maximum(self.starts[runs[first_idx]], lows[interval_ids[first_idx]])
            + self.shifts[runs[first_idx]]
        )
        new_highs = (
            np.minimum(self.ends[runs[last_idx]], highs[interval_ids[last_idx]])
            + self.shifts[runs[last_idx]]
        )
        return np.sort(new_lows), np.sort(new_highs)


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix array row with the previous row, capped at ``limit``.

    The interval of a string of n + 1 symbols ends where the LCP is at most n. The first interval to end at a row
    therefore determines that row's value, and only those intervals need to be extended.
    """
    bwt = BurrowsWheelerTransform(symbols, suffix_array)
    lcp = np.full(len(symbols) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    lows = np.array([0], np.int32)
    highs = np.array([len(symbols)], np.int32)
    for length in range(limit):
        lows, highs = bwt.extend(lows, highs)
        is_new = lcp[highs] == limit
        lows, highs = lows[is_new], highs[is_new]
        if not len(lows):
            break
        lcp[highs] = length
    return lcp[:-1]


def find_repeat_positions(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted ``eligible`` positions whose ``length`` bytes also start at an earlier eligible position."""
    symbols = encode_with_sentinel(data)
    suffix_array = build_suffix_array(symbols, length)
    substring_ids = np.cumsum(build_lcp_array(symbols, suffix_array, length) < length)
    is_eligible = np.append(eligible, False)[suffix_array]
    positions = suffix_array[is_eligible]
    is_group_start = run_start_mask(substring_ids[is_eligible])
    first_occurrences = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
    return np.sort(
        positions[positions != first_occurrences[np.cumsum(is_group_start) - 1]]
    )
