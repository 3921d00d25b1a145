"""Array helpers for code that runs inside tasks, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Spans up to this many bytes are hashed side by side, eight bytes at a time; longer ones singly.
_SHORT_SPAN = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the ``len(texts) + 1`` offsets that divide them."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``values``, divided at ``offsets`` (counted in values), without a copy."""
    borders = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, borders, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of lists without nulls, end to end, and the offsets that divide them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value of a flat array, the number of the part that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any column. The first does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part of a flat array; 0 for an empty part."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    filled = offsets[1:] > offsets[:-1]
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return totals


def chunk_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of parts that hold at most ``limit`` values, or else a single part."""
    first = 0
    while first < len(offsets) - 1:
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield first, last
        first = last


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    eights = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_SPAN, 8):
        left = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ (eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = longer[left > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_byte_class_runs(
    kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest runs of bytes of one kind within a text, except those of kind 0.

    Returns their starts, their ends, and the offsets that divide the runs among the texts.
    """
    border = np.append(change_mask(kinds), True)
    border[offsets] = True
    wanted = kinds != 0
    starts = np.flatnonzero(border[:-1] & wanted)
    ends = np.flatnonzero(border[1:] & wanted) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sort_unique_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each part of a flat array sorted and without repeats, and the new offsets. Reorders ``values``."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    first = np.append(change_mask(values), True)
    first[offsets] = True
    kept = np.flatnonzero(first[:-1])
    return values[kept], np.searchsorted(kept, offsets)
