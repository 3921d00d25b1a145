"""A signature tree for similarity self-joins over a bounded number of sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tallydock.llm.arrays import parent_indices

FAN_OUT = 4

# Node pairs are evaluated in batches, limited to this many pairs and this many bitmap words.
_BATCH_PAIRS = 2048
_BATCH_WORDS = 1 << 19


class _Level(NamedTuple):
    """Per-node subtree aggregates: the OR of the bitmaps, the minimum set size and the maximum shared-token count."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class SignatureTree:
    """A tree of bitmap signatures whose leaves are the sets in input order, so similar sets should be adjacent.

    Each token that occurs in two or more sets gets its own bit. Intersecting two nodes' bitmaps therefore gives an
    upper bound on the overlap of any sets in their subtrees, and the exact overlap for two leaves.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        _, token_indices, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = token_counts[token_indices] > 1
        bits = np.cumsum(token_counts > 1)[token_indices[is_shared]]
        set_indices = parent_indices(offsets)[is_shared]
        bitmaps = np.zeros((len(offsets) - 1, bits.max(initial=0) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (set_indices, bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        self._levels = [
            _Level(
                bitmaps,
                np.diff(offsets),
                np.bincount(set_indices, minlength=len(bitmaps)),
            )
        ]
        while len((child_level := self._levels[-1]).bitmaps) > 1:
            reductions = zip((np.bitwise_or, np.minimum, np.maximum), child_level)
            self._levels.append(
                _Level(
                    *(_reduce_by_parent(ufunc, values) for ufunc, values in reductions)
                )
            )

    def links(self, threshold_pct: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairs of sets with Jaccard similarity of at least ``threshold_pct`` percent, as two index arrays."""
        empty = np.empty(0, np.int64)
        left, right = zip(
            (empty, empty),
            *self._traverse(threshold_pct, lambda height, a, b: np.ones(len(a), bool)),
        )
        return np.concatenate(left), np.concatenate(right)

    def merge_groups(self, threshold_pct: int, groups: np.ndarray) -> np.ndarray:
        """Merge ``groups`` linked by similar sets, returning the minimum group id in each set's connected component.

        Node pairs that lie entirely within one group are not expanded, so a large cluster of near-duplicates needs
        only a few comparisons per set rather than one per pair.
        """
        groups = groups.copy()

        def in_different_groups(
            height: int, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            min_ids, max_ids = (
                _reduce_by_parent(ufunc, groups, FAN_OUT**height)
                for ufunc in (np.minimum, np.maximum)
            )
            return np.minimum(min_ids[left], min_ids[right]) != np.maximum(
                max_ids[left], max_ids[right]
            )

        for left, right in self._traverse(threshold_pct, in_different_groups):
            while len(unmerged := np.flatnonzero(groups[left] != groups[right])):
                min_id, max_id = sorted(
                    (groups[left[unmerged[0]]], groups[right[unmerged[0]]])
                )
                groups[groups == max_id] = min_id
        return groups

    def _traverse(
        self, threshold_pct: int, pair_filter: Callable[..., np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse node pairs depth-first, pruning those whose maximum possible overlap is below the threshold."""
        batch_size = int(
            np.clip(_BATCH_WORDS // self._levels[0].bitmaps.shape[1], 1, _BATCH_PAIRS)
        )
        left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        root = np.arange(len(self._levels[-1].bitmaps))
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            level = self._levels[height]
            required = threshold_pct * (level.smallest[left] + level.smallest[right])
            size_mask = (100 + threshold_pct) * np.minimum(
                level.largest[left], level.largest[right]
            ) >= required
            left, right, required = np.array([left, right, required])[
                :, size_mask & pair_filter(height, left, right)
            ]
            overlap = np.bitwise_count(level.bitmaps[left] & level.bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            left, right = np.array([left, right])[
                :, (100 + threshold_pct) * overlap >= required
            ]
            if height == 0:
                yield left[left < right], right[left < right]
                continue
            left = np.add.outer(left * FAN_OUT, left_child)
            right = np.add.outer(right * FAN_OUT, right_child)
            is_valid = (left <= right) & (right < len(self._levels[height - 1].bitmaps))
            left, right = left[is_valid], right[is_valid]
            for start in range(0, len(left), batch_size):
                stack.append(
                    (
                        height - 1,
                        left[start : start + batch_size],
                        right[start : start + batch_size],
                    )
                )


def _reduce_by_parent(
    ufunc: np.ufunc, values: np.ndarray, n_children: int = FAN_OUT
) -> np.ndarray:
    return ufunc.reduceat(values, np.arange(0, len(values), n_children))
