"""Load tokenizer files and encode text with the matching tokenizer library."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallydock.llm.arrays import list_array
from tallydock.llm.tasks import worker_memory
from tallydock.llm.word_memo import CachedWordEncoder

T = TypeVar("T")

# Published pre-tokenizer patterns. Their matches never contain a space after a visible character.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Matches also never contain this punctuation after a letter, or a line feed after a visible character.
_PUNCTUATION = ".,;:!?"

# Normalizers that give the same result whether applied to the whole text or word by word.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file broadcast to the executors. Its size depends on the vocabulary, not the corpus."""

    digest: str
    content: Broadcast[bytes]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerFile:
        content = Path(path).read_bytes()
        return cls(
            hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
        )

    def built(self, factory: Callable[[bytes], T]) -> T:
        """Return ``factory(content)``. Each worker caches the most recent result across tasks."""
        return worker_memory().keep(
            (self.digest, factory), lambda: factory(self.content.value)
        )


@dataclass(frozen=True)
class LibraryEncoder:
    """Encodes whole texts without BOS, EOS or padding tokens, and without truncation.

    Attributes:
        library: Name and version of the tokenizer library.
        id_count: Exclusive upper bound on token ids.
    """

    encode: Callable[[pa.Array], pa.ListArray]
    library: str
    id_count: int


def library_encoder(content: bytes) -> LibraryEncoder:
    """Build an encoder from a ``tokenizers`` JSON file or a ``sentencepiece`` model.

    It encodes word by word when the tokenizer config guarantees identical ids, and whole texts otherwise.
    """
    return (
        _json_encoder(content.decode())
        if content.startswith(b"{")
        else _sentencepiece_encoder(content)
    )


def _json_encoder(content: str) -> LibraryEncoder:
    tokenizer = tokenizers.Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, word_indices = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            word_indices.append(np.array(encoding.word_ids, np.int64) + start)
        return list_array(
            np.concatenate(ids),
            np.searchsorted(np.concatenate(word_indices), np.arange(len(words) + 1)),
        )

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return _id_lists(
            [
                tokenizer.encode(text.decode(), add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    config = json.loads(content)
    added_token_chars = {
        char for token in config.get("added_tokens", []) for char in token["content"]
    }
    delimiters = (
        _PUNCTUATION.encode()
        if added_token_chars.isdisjoint(_PUNCTUATION + "\n")
        else b""
    )
    encode = (
        CachedWordEncoder(encode_words, delimiters).encode
        if _json_respects_word_boundaries(config)
        else encode_texts
    )
    return LibraryEncoder(
        encode,
        f"tokenizers {tokenizers.__version__}",
        max(tokenizer.get_vocab().values()) + 1,
    )


def _json_respects_word_boundaries(config: dict) -> bool:
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    is_byte_level = (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    )
    is_word_split = first == {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (is_byte_level or is_word_split)
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(map(is_plain_token, config.get("added_tokens", [])))
    )


def is_plain_token(added: dict) -> bool:
    """Return whether an added token is matched literally, regardless of context, and contains no spaces."""
    return not (
        added["lstrip"]
        or added["rstrip"]
        or added["single_word"]
        or " " in added["content"]
    )


def _sentencepiece_encoder(content: bytes) -> LibraryEncoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    space_ids = [model.piece_to_id("▁")]

    def encode_words(words: list[str]) -> pa.ListArray:
        # Strip each word's leading space, because the model prepends one to every input.
        return _id_lists(
            [
                ids or space_ids
                for ids in model.encode([word[1:] for word in words], num_threads=1)
            ]
        )

    def encode_by_words(texts: pa.Array) -> pa.ListArray:
        space_prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        return cached_encoder.encode(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, space_prefixed)
        )

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return _id_lists(
            model.encode(texts.cast(pa.string()).to_pylist(), num_threads=1)
        )

    cached_encoder = CachedWordEncoder(encode_words)
    encode = (
        encode_by_words
        if _sentencepiece_respects_word_boundaries(model)
        else encode_texts
    )
    return LibraryEncoder(
        encode, f"sentencepiece {sentencepiece.__version__}", model.vocab_size()
    )


def _sentencepiece_respects_word_boundaries(
    model: sentencepiece.SentencePieceProcessor,
) -> bool:
    probe = "A  \ufb01\t\u200b e\u0301 "
    return (
        model.normalize(probe) == f" {probe}".replace(" ", "▁")
        and model.is_byte(model.piece_to_id("<0x00>"))
        and not any(
            re.search("[^▁]▁", piece)
            for piece in model.id_to_piece(list(range(model.vocab_size())))
        )
    )


def _id_lists(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))
