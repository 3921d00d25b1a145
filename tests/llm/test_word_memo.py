"""Test that splitting text at punctuation and newlines does not change the tokenization."""

from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from tallydock.llm.tokenizer_files import library_encoder, tokenizer_path


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_letter_punctuation_and_whitespace_combinations_match_reference_tokenizer(name):
    parts = [
        "Ab",
        "'s",
        ".",
        "?",
        "\n",
        "\r",
        " ",
        "7",
        "\u03a3",
        "\u0301",
        "\u00a0",
        "<|endoftext|>",
    ]
    texts = ["", *map("".join, product(parts, repeat=4))]
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    actual = library_encoder(Path(tokenizer_path(name)).read_bytes()).encode(
        pa.array(texts).cast(pa.binary())
    )
    assert actual.to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
