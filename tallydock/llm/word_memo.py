"""Word-level tokenization cache that encodes each distinct word once.

Most tokenizers never merge a visible character with a following space. Splitting a text there and concatenating
the tokens of each word gives exactly the same result as encoding it whole. About 90% of words are cache hits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.arrays import binary_array, flatten_bytes, flatten_values, list_array

MEMO_BYTES = 32 * 1024 * 1024


def split_words(
    texts: pa.Array, delimiters: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible character, and return the words and per-text offsets.

    All non-ASCII whitespace, and the word boundary marker U+2581, have the lead byte C2, E1, E2 or E3, so texts are
    never split after a character with one of those lead bytes. If ``delimiters`` is given, also split between an
    ASCII letter and a delimiter, and between a visible ASCII character and a line feed.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    two_byte_lead = data.take(spaces - 2, mode="clip")
    three_byte_lead = data.take(spaces - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[
            (two_byte_lead != 0xC2)
            & ((three_byte_lead < 0xE1) | (three_byte_lead > 0xE3))
        ]
    ] = True
    if delimiters:
        candidates = (
            np.flatnonzero(np.isin(np.arange(256), [*delimiters, 0x0A]).take(data[1:]))
            + 1
        )
        prev_byte = data[candidates - 1]
        after_letter = ((prev_byte | 0x20) >= ord("a")) & (
            (prev_byte | 0x20) <= ord("z")
        )
        is_boundary[
            candidates[
                after_letter
                | (data[candidates] == 0x0A) & (prev_byte > 0x20) & (prev_byte < 0x7F)
            ]
        ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class CachedWordEncoder:
    """Encodes texts with a word-level encoder, caching up to ``MEMO_BYTES`` of words and their token ids."""

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], delimiters: bytes = b""
    ):
        self._encode_words = encode_words
        self._stops = delimiters
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_words(texts, self._stops)
        dict_encoded = words.dictionary_encode()
        ids, word_offsets = flatten_values(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return list_array(ids, word_offsets[text_offsets])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        query_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            new_ids = self._encode_words(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)
