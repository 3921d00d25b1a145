"""Hashed shingle (word n-gram) sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallydock.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    hash_spans,
    lower_ascii,
    mix64,
    lengths_to_offsets,
    ranges,
    find_byte_class_runs,
    sort_unique_segments,
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, and the offsets that delimit each text's set.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_size`` words
    yields one shingle of all its words, and a text with no words yields none.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = find_byte_class_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that shingles never cross into the next one and short texts still fill a shingle.
    padded_offsets = word_offsets + (shingle_size - 1) * np.arange(len(word_offsets))
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes[ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        lower_ascii(data), starts, ends
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[i : i + len(hashes)]
    n_shingles = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    return sort_unique_segments(
        mix64(hashes[ranges(padded_offsets[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )
