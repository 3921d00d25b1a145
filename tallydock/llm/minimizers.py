"""Partition a text's sliding windows by minimizer, so identical windows get the same key regardless of position."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallydock.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    sliding_uint64,
    mix64,
    ranges,
)

# Periodic text has the same minimizer throughout, so long runs are split into segments of this many windows.
SEGMENT_WINDOWS = 512

# Number of positions hashed at a time, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows that share a key, with their text index and byte range in the flattened data.

    Only a ``periodic`` segment (one that contains its minimizer more than once) can have duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray


def cut_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> Segments:
    """Assign each ``window_size``-byte window within a text to one segment, keyed by its minimum n-gram hash."""
    positions, minimizers = _minimizer_events(data, window_size, gram_size)
    is_new = change_mask(minimizers)
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([positions[is_new], offsets, start_limits]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_segments = np.where(
        boundaries[:-1] < start_limits[text_indices],
        -(-np.diff(boundaries) // SEGMENT_WINDOWS),
        0,
    )
    first_windows = np.repeat(boundaries[:-1], n_segments) + SEGMENT_WINDOWS * ranges(
        np.zeros_like(n_segments), n_segments
    )
    last_windows = (
        np.minimum(
            first_windows + SEGMENT_WINDOWS, np.repeat(boundaries[1:], n_segments)
        )
        - 1
    )
    first_events, last_events = (
        np.searchsorted(positions, windows, "right") - 1
        for windows in (first_windows, last_windows)
    )
    return Segments(
        np.repeat(text_indices, n_segments),
        first_windows,
        last_windows + window_size,
        mix64(minimizers[first_events]),
        last_events > first_events,
    )


def _minimizer_events(
    data: np.ndarray, window_size: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes or occurs again, and the minimizer at each."""
    grams_per_window = window_size - gram_size + 1
    positions = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        # Overlap the previous block by one window to detect a change at the block boundary.
        overlap = min(start, 1)
        hashes = _gram_hashes(
            data[start - overlap : start + _BLOCK_SIZE + window_size - 1], gram_size
        )
        min_hashes = _sliding_minimum(hashes, grams_per_window)
        events = np.flatnonzero(
            change_mask(min_hashes) | (hashes[grams_per_window - 1 :] == min_hashes)
        )[overlap:]
        positions.append(events + start - overlap)
        minimizers.append(min_hashes[events])
    return np.concatenate(positions), np.concatenate(minimizers)


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    span = min(gram_size, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - span + 1] << np.uint64(64 - 8 * span)
    )
    while step := min(span, gram_size - span):
        prefix_hashes = hashes[:-step]
        hashes = (prefix_hashes ^ prefix_hashes >> 29) * GOLDEN_RATIO_64 + hashes[step:]
        span = span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
