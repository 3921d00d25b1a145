"""Word vectors built with random indexing (Kanerva et al., 2000) and pooled per text.

Every word has a sparse random *index vector*. Its *context vector* is the sum of its neighbours' index vectors over
a corpus, so words used in similar contexts get similar vectors, in one pass and without matrix factorisation.
Words are unnormalised runs of letters, digits, symbols or line breaks. Each is identified by a 64-bit hash, which
determines its index vector. Context vectors are stored only for a bounded vocabulary, at 72 bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.llm import arrays
from tallydock.llm.tasks import SLICE_BYTES, ship_package, to_valid_utf8

DIMENSIONS = 32
POOLED_SIZE = 2 * DIMENSIONS + 8

_NON_ZEROS = 4
_SPACE, _LETTER, _DIGIT, _SIGN, _BREAK = range(5)

_SHARD_BITS = 6
_PENDING_WORDS = 1 << 18
# For most words, each sum fits in a single byte.
_SUM_TYPES = (np.int8, np.int64)
_PACKED_SCHEMA = "shard int, width int, words binary, sums binary"

# Sorted word hashes, and one row per word: document frequency, neighbour count, then summed neighbour index vectors.
Contexts = tuple[np.ndarray, np.ndarray]
_TEXTS, _NEIGHBOURS, _FIRST_SUM = range(3)
_WIDTH = _FIRST_SUM + DIMENSIONS


@dataclass(frozen=True)
class WordVectors:
    """Sorted word hashes (``vocabulary``) and their centred, L2-normalised context vectors (``contexts``)."""

    vocabulary: np.ndarray
    contexts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column per word hash: its context vector (zero if out of vocabulary), then its index vector."""
        vectors = np.zeros((2 * DIMENSIONS, len(hashes)), np.float32)
        if len(self.vocabulary):
            rows = np.searchsorted(self.vocabulary, hashes)
            in_vocabulary = self.vocabulary.take(rows, mode="clip") == hashes
            vectors[:DIMENSIONS, in_vocabulary] = self.contexts[rows[in_vocabulary]].T
        positions, signs = _index_vectors(hashes)
        vectors[DIMENSIONS + positions, np.arange(len(hashes))] = signs / np.sqrt(
            _NON_ZEROS
        )
        return vectors


def fit_word_vectors(
    docs: DataFrame, min_texts: int = 1, max_words: int = 1 << 19
) -> WordVectors:
    """Fit vectors for the words that occur in at least ``min_texts`` texts.

    Before collecting to the driver, each hash-range shard is pruned to its share of ``max_words``, keeping the words
    with the highest document frequency.
    """
    ship_package(docs.sparkSession)
    partial_sums = docs.select(to_valid_utf8("text").alias("text")).mapInArrow(
        _sum_contexts, _PACKED_SCHEMA
    )
    aggregate_shard = partial(
        _total_contexts, min_texts=min_texts, most=max(max_words >> _SHARD_BITS, 1)
    )
    totals = (
        partial_sums.groupBy("shard")
        .applyInArrow(lambda shard: aggregate_shard(shard), _PACKED_SCHEMA)
        .toArrow()
    )
    if not len(totals):
        return WordVectors(
            np.empty(0, np.uint64), np.empty((0, DIMENSIONS), np.float16)
        )
    hashes, sums = zip(
        *((hashes, sums.astype(np.float32)) for hashes, sums in _unpack(totals))
    )
    hashes, sums = np.concatenate(hashes), np.concatenate(sums)
    global_sums = sums.sum(axis=0, dtype=np.float64)
    mean_vector = (global_sums[_FIRST_SUM:] / max(global_sums[_NEIGHBOURS], 1)).astype(
        np.float32
    )
    centred = sums[:, _FIRST_SUM:] - np.outer(sums[:, _NEIGHBOURS], mean_vector)
    centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    order = np.argsort(hashes)
    return WordVectors(hashes[order], centred.astype(np.float16)[order])


def pool(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """Return one row of ``POOLED_SIZE`` features per text, all zero for a text with no words.

    The features are the mean word vector; the mean similarity of adjacent words and the norm of the mean vector,
    each for both the context and index halves; and word statistics: count, lexical diversity, and the share of the
    most frequent word.
    """
    hashes, word_ids, offsets = _words(texts)
    word_counts = np.diff(offsets)
    has_next = _has_next(offsets)
    totals = []
    similarity = np.zeros((2, len(word_ids)), np.float32)
    for dimension, components in enumerate(vectors.of(hashes)):
        values = components.take(word_ids)
        totals.append(arrays.sums(values, offsets))
        similarity[dimension // DIMENSIONS, :-1] += values[:-1] * values[1:]
    totals += [arrays.sums(half * has_next, offsets) for half in similarity]

    text_word_keys, term_freqs = np.unique(
        arrays.parent_indices(offsets) * len(hashes) + word_ids, return_counts=True
    )
    rows = text_word_keys // len(hashes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, rows, term_freqs - 1)
    totals += [
        np.bincount(rows, minlength=len(texts)),
        np.bincount(rows, term_freqs * np.log(term_freqs), len(texts)),
        max_repeats,
    ]

    means = np.column_stack(totals) / np.maximum(word_counts, 1)[:, None]
    norms = np.linalg.norm(
        means[:, : 2 * DIMENSIONS].reshape(len(texts), 2, DIMENSIONS), axis=2
    )
    return np.column_stack([means, norms, np.log1p(word_counts)])


def _sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for start, end in arrays.chunk_ranges(
            arrays.flatten_bytes(batch["text"])[1], SLICE_BYTES
        ):
            pending += _split_by_width(*_contexts(batch["text"][start:end]))
            if sum(len(hashes) for hashes, _ in pending) >= _PENDING_WORDS:
                yield from _pack(*_added(pending))
                pending = []
    if pending:
        yield from _pack(*_added(pending))


def _total_contexts(shard: pa.Table, min_texts: int, most: int) -> pa.Table:
    hashes, sums = _added(list(_unpack(shard)))
    most_frequent = np.sort(np.argsort(-sums[:, _TEXTS], kind="stable")[:most])
    vocab_indices = most_frequent[sums[most_frequent, _TEXTS] >= min_texts]
    return pa.Table.from_batches(
        _pack(hashes[vocab_indices], sums[vocab_indices]), shard.schema
    )


def _contexts(texts: pa.Array) -> Contexts:
    hashes, word_ids, offsets = _words(texts)
    pair_starts = np.flatnonzero(_has_next(offsets))
    sums = np.zeros((len(hashes), _WIDTH), np.int64)
    sums[:, _TEXTS] = np.bincount(
        arrays.sort_unique_segments(word_ids.copy(), offsets)[0], minlength=len(hashes)
    )
    positions, signs = _index_vectors(hashes)
    for word, neighbour in (
        (word_ids[pair_starts], word_ids[pair_starts + 1]),
        (word_ids[pair_starts + 1], word_ids[pair_starts]),
    ):
        sums[:, _NEIGHBOURS] += np.bincount(word, minlength=len(hashes))
        for position, sign in zip(positions + _FIRST_SUM, signs):
            np.add.at(
                sums.ravel(),
                word * _WIDTH + position.take(neighbour),
                sign.take(neighbour),
            )
    return hashes, sums


def _added(parts: list[Contexts]) -> Contexts:
    hashes = np.unique(np.concatenate([part_hashes for part_hashes, _ in parts]))
    totals = np.zeros((len(hashes), _WIDTH), np.int64)
    for part_hashes, sums in parts:
        flat_indices = np.searchsorted(hashes, part_hashes)[
            :, None
        ] * _WIDTH + np.arange(_WIDTH)
        np.add.at(
            totals.ravel(),
            flat_indices.ravel(),
            sums.astype(np.int64, copy=False).ravel(),
        )
    return hashes, totals


def _split_by_width(hashes: np.ndarray, sums: np.ndarray) -> Iterator[Contexts]:
    fits_int8 = sums[:, :_FIRST_SUM].max(axis=1) <= np.iinfo(_SUM_TYPES[0]).max
    for mask, sum_type in zip((fits_int8, ~fits_int8), _SUM_TYPES):
        yield hashes[mask], sums.astype(sum_type, copy=False)[mask]


def _pack(hashes: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize word hashes and sums into one row per shard (hash range) and integer width."""
    for width, (part_hashes, part_sums) in enumerate(_split_by_width(hashes, sums)):
        if len(part_hashes):
            shards, counts = np.unique(
                part_hashes >> (64 - _SHARD_BITS), return_counts=True
            )
            offsets = arrays.lengths_to_offsets(counts)
            yield pa.record_batch(
                {
                    "shard": shards.astype(np.int32),
                    "width": np.full(len(shards), width, np.int32),
                    "words": arrays.binary_array(part_hashes, offsets),
                    "sums": arrays.binary_array(part_sums.ravel(), offsets * _WIDTH),
                }
            )


def _unpack(packed: pa.Table) -> Iterator[Contexts]:
    """Yield the word hashes and sums for each integer width present, concatenated in shard order."""
    order = np.argsort(packed["shard"].to_numpy())
    for width, sum_type in enumerate(_SUM_TYPES):
        if rows := order[packed["width"].to_numpy()[order] == width].tolist():
            hashes, sums = (
                b"".join(column[row].as_buffer() for row in rows)
                for column in packed.columns[2:]
            )
            yield np.frombuffer(hashes, np.uint64), np.frombuffer(
                sums, sum_type
            ).reshape(-1, _WIDTH)


def _index_vectors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of each word's non-zero entries, one per equal-sized block of dimensions."""
    random_values = arrays.mix64(
        hashes
        + np.arange(1, _NON_ZEROS + 1, dtype=np.uint64)[:, None]
        * arrays.GOLDEN_RATIO_64
    ).view(np.int64)
    block_size = DIMENSIONS // _NON_ZEROS
    return random_values % block_size + block_size * np.arange(_NON_ZEROS)[
        :, None
    ], np.where(random_values < 0, -1, 1)


@cache
def _byte_kinds() -> np.ndarray:
    classes = np.full(256, _SIGN, np.uint8)
    classes[[byte for byte in range(256) if byte >= 0x80 or chr(byte).isalpha()]] = (
        _LETTER
    )
    classes[list(b"0123456789")], classes[list(b" \t\r")], classes[list(b"\n")] = (
        _DIGIT,
        _SPACE,
        _BREAK,
    )
    return classes


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word hashes, each word's index into them, and the per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, ends, text_offsets = arrays.find_byte_class_runs(
        _byte_kinds()[data], offsets
    )
    dict_encoded = pa.array(arrays.hash_spans(data, starts, ends)).dictionary_encode()
    hashes, inverse = np.unique(dict_encoded.dictionary.to_numpy(), return_inverse=True)
    return hashes, inverse.take(dict_encoded.indices.to_numpy()), text_offsets


def _has_next(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are followed by another word in the same text."""
    is_text_start = np.zeros(offsets[-1] + 1, bool)
    is_text_start[offsets] = True
    return ~is_text_start[1:]
