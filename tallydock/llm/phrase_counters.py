"""Executor-side helpers that build, merge and serialize counters for dynamic phrase counting.

A counter's ``key`` is its phrase and group, separated by a line feed. It stays active through ``last_step``, inclusive.
The counter for the empty phrase holds its group's total word count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallydock.llm import arrays
from tallydock.llm.routing import Hop

# Sentinel for a cell of the activation step table that no frequent phrase has hashed to yet.
NEVER_ACTIVE = 255

SHUFFLE_BLOCK_SCHEMA = "station bigint, parcel binary"

_COUNTER_SCHEMA = pa.schema(
    {"key": pa.binary(), "count": pa.int64(), "last_step": pa.uint8()}
)
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~_IS_PHRASE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))


@dataclass(frozen=True)
class _Words:
    """The lowercased words of a batch of texts. ``continued`` is true if the next word is in the same segment."""

    spellings: pa.Array
    hashes: np.ndarray
    continued: np.ndarray
    by_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Words:
        data, offsets = arrays.flatten_bytes(texts)
        data, in_word = arrays.lower_ascii(data), _IS_WORD_BYTE.take(data)
        starts, ends, word_offsets = arrays.find_byte_class_runs(in_word, offsets)
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(_IS_PHRASE_DELIMITER.take(data)))
        ] = is_segment_start[word_offsets] = True
        tokens = arrays.binary_array(
            data[in_word], arrays.lengths_to_offsets(ends - starts)
        )
        return cls(
            tokens,
            arrays.hash_spans(data, starts, ends),
            ~is_segment_start[1:],
            word_offsets,
        )


def count_active_phrases(
    texts: pa.Array,
    groups: pa.Array,
    activation_steps: np.ndarray,
    step: int,
    cycle_length: int,
    max_words: int,
) -> Iterator[pa.Table]:
    """Yield counter tables with a count of 1 for each occurrence of a phrase that is active at ``step``.

    Single words are active from step 0. A longer phrase is active from the later of its two subphrases' entries in
    ``activation_steps``. Each phrase stays active for ``cycle_length`` steps.
    """
    words = _Words.of(texts)
    row_indices = arrays.parent_indices(words.by_text)
    if step < cycle_length:
        yield _build_counter_table(
            pc.binary_join_element_wise(b"", groups, b"\n"),
            np.diff(words.by_text),
            cycle_length - 1,
        )

    start_steps = np.zeros(len(row_indices), np.uint8)
    hashes = _hash_values(groups)[row_indices]
    for length in range(1, max_words + 1):
        active = np.flatnonzero(
            (start_steps <= step) & (start_steps >= max(step - cycle_length + 1, 0))
        )
        phrases = pc.binary_join_element_wise(
            *(words.spellings.take(active + offset) for offset in range(length)), b" "
        )
        keys = pc.binary_join_element_wise(
            phrases, groups.take(row_indices[active]), b"\n"
        )
        yield _build_counter_table(
            keys, 1, start_steps[active] + np.uint8(cycle_length - 1)
        )
        if length < max_words:
            hashes = hashes[: len(start_steps)] + words.hashes[
                length - 1 :
            ] * _position_multipliers(length - 1)
            frequent_since = np.maximum(
                start_steps,
                activation_steps.take(_cells(hashes, len(activation_steps))),
            )
            start_steps = np.where(
                words.continued[length - 1 : -1],
                np.maximum(frequent_since[:-1], frequent_since[1:]),
                NEVER_ACTIVE,
            )


def get_cell_indices(keys: pa.Array, n_cells: int, max_words: int) -> np.ndarray:
    """Return the cell indices that ``count_active_phrases`` looks up, for phrases that can be part of a longer one."""
    parts = pc.split_pattern(keys, b"\n", max_splits=1)
    words = _Words.of(pc.list_element(parts, 0))
    lengths = np.diff(words.by_text)
    weighted_hashes = words.hashes * _position_multipliers(
        arrays.ranges(np.zeros_like(lengths), lengths)
    )
    hashes = _hash_values(pc.list_element(parts, 1)) + arrays.sums(
        weighted_hashes, words.by_text
    )
    return _cells(hashes, n_cells)[(lengths > 0) & (lengths < max_words)]


def merge_counters(counters: Iterable[pa.Table]) -> pa.Table:
    """Sum the counters by key. Keys are compared byte by byte, so every count is exact."""
    table = pa.concat_tables(counters)
    encoded_keys = table["key"].combine_chunks().dictionary_encode()
    key_indices = encoded_keys.indices.to_numpy()
    counts = np.zeros(len(encoded_keys.dictionary), np.int64)
    last_steps = np.zeros(len(encoded_keys.dictionary), np.uint8)
    np.add.at(counts, key_indices, table["count"].to_numpy())
    last_steps[key_indices] = table["last_step"].to_numpy()
    return _build_counter_table(encoded_keys.dictionary, counts, last_steps)


def to_shuffle_blocks(counters: pa.Table, hop: Hop, sender: int) -> pa.Table:
    """Partition the counters by next-hop destination and serialize each partition as a ``SHUFFLE_BLOCK_SCHEMA`` row."""
    destinations = hop.station(hop.bucket(_hash_values(counters["key"])), sender)
    order = pc.sort_indices(pa.array(destinations)).to_numpy()
    destinations, counters = destinations[order], counters.take(order)
    boundaries = np.append(
        np.flatnonzero(arrays.change_mask(destinations)), len(destinations)
    )
    blocks = [
        pack(counters[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]
    return pa.table(
        {
            "station": destinations[boundaries[:-1]],
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def pack(counters: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {
        "use_dictionary": ["count", "last_step"],
        "column_encoding": {"key": "DELTA_LENGTH_BYTE_ARRAY"},
    }
    pq.write_table(
        counters,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings,
    )
    return sink.getvalue().to_pybytes()


def read_shuffle_blocks(blocks: pa.Array) -> Iterator[pa.Table]:
    return (
        pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)
        for block in blocks
    )


def _build_counter_table(
    keys: pa.Array, counts: np.ndarray | int, last_steps: np.ndarray | int
) -> pa.Table:
    columns = [
        keys,
        np.full(len(keys), counts, np.int64),
        np.full(len(keys), last_steps, np.uint8),
    ]
    return pa.table(columns, schema=_COUNTER_SCHEMA)


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(values)
    return arrays.hash_spans(data, offsets[:-1], offsets[1:])


def _position_multipliers(positions: np.ndarray | int) -> np.ndarray:
    return arrays.GOLDEN_RATIO_64 ** np.atleast_1d(positions).astype(np.uint64)


def _cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_cells) >> 32).view(np.int64)
