"""Min-max hash signatures (Ji et al., 2013) with banding for locality-sensitive hashing (LSH).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity, and the
same holds for the maximum. Each permutation therefore yields two signature values. No element is both minimum and
maximum, so the two matches are slightly negatively correlated: their mean is unbiased and has lower variance than that
of two minima.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallydock.llm.arrays import GOLDEN_RATIO_64, chunk_ranges, mix64

# Number of set elements permuted at a time, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 16
_MAX_ROWS_PER_BAND = 32


def signatures(
    elements: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one row per set: its minimum under each permutation, followed by its maxima.

    Elements must be uniformly distributed hashes. Empty sets yield all zeros.
    """
    multipliers = mix64(np.arange(1, n_permutations + 1)).astype(np.uint32) | np.uint32(
        1
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    bounds = np.append(offsets[non_empty], offsets[-1])
    extrema = np.zeros((2, n_permutations, len(offsets) - 1), np.uint32)
    for start, end in chunk_ranges(bounds, _BLOCK_SIZE):
        block = elements[bounds[start] : bounds[end]].astype(np.uint32)
        set_starts = bounds[start:end] - bounds[start]
        permuted = np.empty_like(block)
        block_extrema = np.empty((2, n_permutations, end - start), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(block, multiplier, out=permuted)
            np.minimum.reduceat(permuted, set_starts, out=block_extrema[0, i])
            np.maximum.reduceat(permuted, set_starts, out=block_extrema[1, i])
        extrema[:, :, non_empty[start:end]] = block_extrema
    return extrema.reshape(2 * n_permutations, -1).T


@dataclass(frozen=True)
class Banding:
    """An even number of LSH ``bands`` with ``rows`` values each. Half hold minima, half the corresponding maxima."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> Banding:
        """Choose the longest bands that collide about 1/3 of the time at ``similarity``, and enough for ``miss_rate``."""
        if similarity == 1:
            return cls(2, _MAX_ROWS_PER_BAND)
        rows = min(max(int(math.log(1 / 3, similarity)), 1), _MAX_ROWS_PER_BAND)
        return cls(2 * math.ceil(math.log(miss_rate, 1 - similarity**rows) / 2), rows)

    @property
    def permutations(self) -> int:
        return self.bands * self.rows // 2

    def keys(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set with a 64-bit key for each band. Each band is hashed with a different seed."""
        band_values = signatures(elements, offsets, self.permutations).reshape(
            -1, self.bands, self.rows
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = mix64(keys + band_values[:, :, row])
        return np.ascontiguousarray(keys).view(np.int64)
