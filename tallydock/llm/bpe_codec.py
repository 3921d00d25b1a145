"""Byte-level BPE that uses backtracking instead of replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding just
the pair's bytes gives those two tokens. The encoder therefore takes the longest matching token, falls back to shorter
ones until one is compatible with the previous token, and backtracks if none is. Dead-end positions are never
retried, so the running time is linear in the length of the text.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from tallydock.llm.arrays import binary_array, flatten_bytes, flatten_values, list_array
from tallydock.llm.tokenizer_files import BYTE_LEVEL_PATTERN, is_plain_token
from tallydock.llm.word_memo import CachedWordEncoder

PAIR_TABLE_SIZE = 1 << 17

# Vocabulary files represent these bytes as themselves and map the rest, in order, to code points from U+0100 upward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)

_PRETOKENIZE_REGEX = regex.compile(BYTE_LEVEL_PATTERN)
_END_OF_LATIN = "\u0370"


class BpeCodec:
    """Encoder and decoder for a byte-level BPE tokenizer in the ``tokenizers`` JSON format.

    Bytes are stored as Latin-1 strings because the Aho-Corasick automaton operates on strings.
    """

    def __init__(self, content: bytes):
        settings = read_settings(content)
        vocabulary = settings["model"]["vocab"]
        self._spelling = {
            token: text.translate(_CODEPOINT_TO_BYTE)
            for text, token in vocabulary.items()
        }
        self._added = {
            added["content"]: added["id"] for added in settings["added_tokens"]
        }
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._origin = {
            token: (-1, token, token)
            for token, text in self._spelling.items()
            if len(text) == 1
        }
        for rank, merge in enumerate(settings["model"]["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart(left, right)
            ):
                self._origin[vocabulary[left_text + right_text]] = (rank, left, right)
                self._merge_rank[left, right] = rank
        self._compatible = lru_cache(PAIR_TABLE_SIZE)(self._stay_apart)
        self._build_automaton()
        self._build_offset_table()
        added_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = regex.compile(f"({added_pattern or '(?!)'})").split
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts to token ids. Text that matches an added token is encoded as that token."""
        return self._memo.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids, id_offsets = flatten_values(id_lists)
        unk_id = len(self._token_bytes) - 1
        data, byte_offsets = flatten_bytes(
            self._token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        texts = binary_array(data, byte_offsets[id_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _build_automaton(self) -> None:
        """Build an automaton that maps each state to its longest prefix token, linked to the next shorter one."""
        tokens = {self._spelling[token]: token for token in self._origin}
        self._automaton = ahocorasick.Automaton()
        self._longest = max(map(len, tokens))
        for prefix in sorted(
            {text[:end] for text in tokens for end in range(1, len(text) + 1)}
        ):
            fallback = self._automaton.get(prefix[:-1], None)
            self._automaton.add_word(
                prefix,
                (
                    (tokens[prefix], len(prefix), fallback)
                    if prefix in tokens
                    else fallback
                ),
            )
        self._automaton.make_automaton()

    def _build_offset_table(self) -> None:
        """Store the bytes of all tokens in one buffer indexed by id, with a final empty entry for unknown ids."""
        added = {token: text.encode() for text, token in self._added.items()}
        ids = range(max([*self._spelling, *added]) + 2)
        token_bytes = [
            added.get(token) or self._spelling.get(token, "").encode("latin-1")
            for token in ids
        ]
        self._token_bytes = pa.array(token_bytes, pa.binary())

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges along their boundary, latest first, checking that no merge across it would take priority.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in words:
            for part in self._around_added(word):
                if part in self._added:
                    ids.append(self._added[part])
                else:
                    for piece in _pretokenize(part):
                        ids += self._encode_piece(piece.encode().decode("latin-1"))
            offsets.append(len(ids))
        return list_array(np.array(ids, np.int32), np.array(offsets))

    def _encode_piece(self, piece: str) -> list[int]:
        iter_matches = self._automaton.iter_long
        is_compatible = self._compatible
        max_token_length = self._longest
        stack, dead_ends, position = [], set(), 0
        match = next(iter_matches(piece[:max_token_length]))[1]
        while True:
            if match is None:
                dead_ends.add(position)
                _, length, match = stack.pop()
                position -= length
                continue
            token, length, fallback = match
            if (
                position + length in dead_ends
                or stack
                and not is_compatible(stack[-1][0], token)
            ):
                match = fallback
                continue
            stack.append(match)
            position += length
            if position == len(piece):
                return [token for token, _, _ in stack]
            match = next(iter_matches(piece[position : position + max_token_length]))[1]


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens: runs of letters, digits, symbols or whitespace that merges never cross.

    Beyond the Latin blocks, letter classification varies between Unicode versions, so defer to ``tokenizers``.
    """
    if text.isascii() or max(text) < _END_OF_LATIN:
        return _PRETOKENIZE_REGEX.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def read_settings(content: bytes) -> dict:
    """Parse the settings of a tokenizer file. Raises ``ValueError`` unless it is a plain byte-level BPE."""
    settings = json.loads(content)
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(name) for name in unsupported_options)
        or settings.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or sum(len(text) == 1 for text in model["vocab"]) != 256
        or not all(map(is_plain_token, settings["added_tokens"]))
    ):
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    return settings
