"""Assign a source block to each slot of a mixture.

The schedule is deterministic given the source sizes and a seed, so tasks compute their own shards and reruns match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallydock.llm.arrays import GOLDEN_RATIO_64, mix64, ranges

SLOT_SCHEMA = "shard bigint, slot bigint, number bigint, epoch bigint, block bigint, length bigint"

_FEISTEL_ROUNDS = 6


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight. Cap each source at ``max_epochs`` times its size and redistribute the excess."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        source_id: Fraction(weight)
        for source_id, weight in enumerate(weights)
        if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source_id in sorted(
        positive_weights,
        key=lambda source_id: sizes[source_id] / positive_weights[source_id],
    ):
        targets[source_id] = min(
            remaining * positive_weights[source_id] / remaining_weight,
            Fraction(max_epochs * sizes[source_id]),
        )
        remaining = remaining - targets[source_id]
        remaining_weight = remaining_weight - positive_weights[source_id]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)`` without materializing it.

    Uses a Feistel network over a power-of-four domain, with cycle walking for results that are out of range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN_RATIO_64)
            left, right = right, left ^ mix64(right + key) & mask
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending].astype(np.uint64)]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """Samples exactly ``wanted`` tokens from sources of ``sizes`` tokens, in shards of ``shard_blocks`` slots.

    Each source is read in epochs. An epoch is a new permutation of its full blocks, followed by its trailing partial
    block. The last block sampled from a source is truncated to meet the target.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    @property
    def n_shards(self) -> int:
        return -(-int(self._quotas().sum()) // self.shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return one shard's slot assignments as ``SLOT_SCHEMA`` rows."""
        preceding_counts, counts = self._source_counts(shard)
        source_ids = np.repeat(np.arange(len(counts)), counts)
        draw_indices = ranges(preceding_counts, counts)
        sizes = self.sizes[source_ids]
        epochs, epoch_positions = np.divmod(draw_indices, self._blocks(sizes))
        n_full_blocks = sizes // self.block_length
        blocks = epoch_positions.copy()
        is_full = epoch_positions < n_full_blocks
        keys = mix64(
            mix64(
                mix64(np.full(len(source_ids), self.seed))
                + source_ids.astype(np.uint64)
            )
            + epochs.astype(np.uint64)
        )
        blocks[is_full] = permute(
            epoch_positions[is_full], n_full_blocks[is_full], keys[is_full]
        )
        remaining = (
            np.minimum(sizes, self.wanted[source_ids] - epochs * sizes)
            - epoch_positions * self.block_length
        )
        slot_columns = {
            "shard": np.full(len(source_ids), shard),
            "slot": self._random(shard, shard).permutation(len(source_ids)),
        }
        block_columns = {
            "number": source_ids,
            "epoch": epochs,
            "block": blocks,
            "length": np.minimum(remaining, self.block_length),
        }
        return pa.record_batch({**slot_columns, **block_columns})

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined, and for this shard.

        The shard range is bisected repeatedly. The first half's counts are a multinomial draw proportional to the
        range's quotas. Draws that exceed a source's quota are resampled, so the shards together meet the quotas.
        """
        quotas = self._quotas()
        low = 0
        high = self.n_shards
        preceding_counts = np.zeros_like(quotas)
        while high - low > 1:
            middle = (low + high) // 2
            rng = self._random(low, high)
            left_counts = np.zeros_like(quotas)
            while shortfall := (middle - low) * self.shard_blocks - left_counts.sum():
                capacity = quotas - left_counts
                left_counts += np.minimum(
                    rng.multinomial(shortfall, capacity / capacity.sum()), capacity
                )
            if shard < middle:
                quotas, high = left_counts, middle
            else:
                quotas = quotas - left_counts
                preceding_counts = preceding_counts + left_counts
                low = middle
        return preceding_counts, quotas

    def _quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def _blocks(self, token_counts: np.ndarray) -> np.ndarray:
        return -(-token_counts // self.block_length)

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, low, high])
