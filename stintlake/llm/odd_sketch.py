"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap per MinHash sample. Samples shared by two
sets cancel in the XOR of their bitmaps, so the Hamming distance reflects only the few samples that differ.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from stintlake.llm.arrays import bounded_slices, lengths_to_offsets, mix_hash64
from stintlake.llm.frames import Columns

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
)
# Sized so that a batch of shingles stays in the CPU cache while all hash functions are applied to it.
SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Settings for near-duplicate matching and candidate generation.

    A text is represented by its set of ASCII-lowercased shingles of ``shingle_words`` words; a shorter text is a
    single shingle. Two texts are near duplicates if their Jaccard similarity is at least ``threshold``. LSH banding
    and the sketch filter are each tuned for a false negative rate below ``miss_rate`` at the threshold. The rate is
    far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 384
    sketch_bits: int = 1024
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Need a threshold in (0, 1], a word per shingle and a multiple of 64 sketch bits"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and rows per band, using the longest bands that satisfy ``miss_rate``."""
        for rows in range(self.samples, 0, -1):
            for bands in range(1, self.samples // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss_rate:
                    return bands, rows
        raise ValueError("Too few samples for this threshold and miss rate")

    @cached_property
    def max_distance(self) -> int:
        """The Hamming distance cutoff for near-duplicate sketches. Each differing sample flips at most two bits."""
        match_prob = self.threshold
        num_samples = self.samples
        mismatch_pmf = np.ones(1)
        for _ in range(num_samples):
            mismatch_pmf = np.convolve(mismatch_pmf, [match_prob, 1 - match_prob])
        return 2 * int(np.searchsorted(np.cumsum(mismatch_pmf), 1 - self.miss_rate))

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def estimate(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set of a text."""
        return self._shingles(text.lower().split())

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
        overlap = len(left & right)
        return overlap > 0 and self._ratio[1] * overlap >= self._ratio[0] * (
            len(left) + len(right) - overlap
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, digest of its words, LSH band keys and odd sketch."""
        hashes, digests = [], []
        for text in texts.to_pylist():
            words = text.lower().split()
            hashes.append(
                np.fromiter(
                    map(xxhash.xxh32_intdigest, self._shingles(words)), np.uint32
                )
            )
            digests.append(hashlib.sha256(b" ".join(words)).digest())
        sizes = np.array([len(text_hashes) for text_hashes in hashes])
        # Mix in the sample index so that equal minima from different hash functions do not collide.
        signatures = mix_hash64(
            self._minima(hashes, sizes)
            | np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        )
        bands, rows = self.banding
        band_keys = (
            signatures[:, : bands * rows]
            .reshape(len(texts), bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )
        return {
            "n_shingles": sizes,
            "digest": digests,
            "bands": list(band_keys),
            "sketch": list(self._fold(signatures)),
        }

    def _shingles(self, words: list[bytes]) -> set[bytes]:
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def _minima(self, hashes: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values, using multiplication by an odd number as each permutation.

        The hashes are also forced to be odd. A zero hash would stay zero and be the minimum under every permutation.
        """
        factors = (
            mix_hash64(np.arange(1, self.samples + 1, dtype=np.uint64)) >> np.uint64(32)
        ).astype(np.uint32) | 1
        minima = np.zeros((len(hashes), self.samples), np.uint64)
        non_empty = np.flatnonzero(sizes)
        for batch_slice in bounded_slices(sizes[non_empty], SHINGLES_PER_BATCH):
            rows = non_empty[batch_slice]
            values, starts = (
                np.concatenate([hashes[row] for row in rows]) | 1,
                lengths_to_offsets(sizes[rows])[:-1],
            )
            minima[rows] = np.array(
                [np.minimum.reduceat(values * factor, starts) for factor in factors]
            ).T
        return minima

    def _fold(self, signatures: np.ndarray) -> np.ndarray:
        bit_indices = (signatures >> np.uint64(32)) % np.uint64(self.sketch_bits)
        sketches = np.zeros((len(signatures), self.sketch_bits // 64), np.uint64)
        word_indices = np.arange(len(signatures))[:, None], (
            bit_indices >> np.uint64(6)
        ).astype(np.intp)
        np.bitwise_xor.at(
            sketches, word_indices, np.uint64(1) << (bit_indices & np.uint64(63))
        )
        return sketches.view(np.int64)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distances between two arrays of sketches."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int64)
