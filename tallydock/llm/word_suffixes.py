"""Word-level suffix arrays, built per batch of texts."""

from __future__ import annotations

import numpy as np

from tallydock.llm.arrays import change_mask

_COMPARISON_BATCH_WORDS = 1 << 21


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``. The last symbol must be a unique sentinel.

    Uses prefix doubling (Larsson and Sadakane, 2007). A suffix is skipped in later rounds once its rank is final,
    which takes only a few words in prose.
    """
    suffix_array = np.argsort(symbols)
    ranks = np.empty_like(suffix_array)
    unresolved = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    depth = 1
    while len(unresolved):
        is_group_start = change_mask(keys)
        ranks[suffix_array[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffix_array[unresolved]
        keys = ranks[tied] * len(ranks) + ranks[tied + depth]
        key_order = np.argsort(keys, kind="stable")
        suffix_array[unresolved], keys, depth = (
            tied[key_order],
            keys[key_order],
            2 * depth,
        )
    return suffix_array


def common_prefixes(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    Only pairs whose preceding symbols differ (irreducible LCPs) are compared. Every other value is derived from
    the match one position earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    match_ends = np.arange(len(suffix_array))
    starts = suffix_array[1:]
    prev_starts = suffix_array[:-1]
    is_irreducible = (symbols[starts] == symbols[prev_starts]) & (
        symbols[starts - 1] != symbols[prev_starts - 1]
    )
    starts, deltas, width = (
        starts[is_irreducible],
        (prev_starts - starts)[is_irreducible],
        1,
    )
    while len(starts):
        width = max(min(2 * width, _COMPARISON_BATCH_WORDS // len(starts)), 1)
        window = match_ends[starts, None] + np.arange(width)
        mismatches = symbols.take(window, mode="clip") != symbols.take(
            window + deltas[:, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_ends[starts] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        starts = starts[~has_mismatch]
        deltas = deltas[~has_mismatch]
    return (np.maximum.accumulate(match_ends) - np.arange(len(suffix_array)))[
        suffix_array
    ]
