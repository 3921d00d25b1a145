import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallydock.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER
from tallydock.llm.tokenizer_files import library_encoder, tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS


@cache
def whole_text_encoder(name):
    """Return a reference encoder that passes the whole text directly to the tokenizer library."""
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name):
    return library_encoder(Path(tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER, PIECE_TOKENIZER])
@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aS' 1.\n\u00a0\u2003\u2581\u0301Σ数"), max_size=5))
@example(EDGE_CASE_TEXTS[1:])
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    actual = encoder(name).encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert actual.to_pylist() == [whole_text_encoder(name)(text) for text in texts]


def test_falls_back_to_whole_text_encoding_when_normalizer_spans_words():
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "New York"},
        "content": "NY",
    }
    actual = library_encoder(json.dumps(config).encode()).encode(
        pa.array([b"in New York"])
    )
    assert actual.to_pylist() == [whole_text_encoder(BYTE_TOKENIZER)("in NY")]
