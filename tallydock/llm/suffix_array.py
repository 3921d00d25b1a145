"""Bounded-depth suffix arrays and the longest-previous-factor (LPF) arrays derived from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_BATCH_ROWS = 4096


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Every suffix must be at least that long.

    Returns the indices into ``starts`` in sorted order, and the length of each suffix's longest common prefix (LCP)
    with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = pc.sort_indices(
        pa.Array.from_buffers(
            pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
        )
    )
    order = order.to_numpy().astype(np.int64)
    lcp = np.zeros(len(starts), np.int64)
    for i in range(1, len(starts), _BATCH_ROWS):
        rows = prefixes[order[i - 1 : i + _BATCH_ROWS]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[i : i + len(first_diff)] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's longest match length at a smaller position, in suffix order, or 0 if below ``min_length``.

    The longest match is always with the nearest preceding or following suffix that has a smaller position.
    """
    next_lcp = np.append(lcp[1:], 0)
    prev_matches = _match_with_previous_smaller(positions, lcp, min_length)
    next_matches = _match_with_previous_smaller(
        positions[::-1], next_lcp[::-1], min_length
    )[::-1]
    return np.maximum(prev_matches, next_matches)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, or 0 if below ``min_length``.

    Uses pointer jumping: a suffix whose target has a greater position adopts that target's pointer.
    """
    pointers = np.arange(len(positions)) - 1
    matches = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        target_is_greater = positions[pointers[active]] > positions[active]
        active = active[target_is_greater & (matches[active] >= min_length)]
        targets = pointers[active]
        matches[active], pointers[active] = (
            np.minimum(matches[active], matches[targets]),
            pointers[targets],
        )
    return np.where(matches >= min_length, matches, 0)
