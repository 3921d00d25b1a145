import hashlib
import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallydock.llm import bpe, queries, word_memo
from tallydock.llm.bpe_codec import BpeCodec
from tallydock.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)

TOKENIZER_PATH = tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
CODEC = BpeCodec(Path(TOKENIZER_PATH).read_bytes())


def expected_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("aent '=-\n\u00a0é", max_size=60), max_size=5))
def test_encode_matches_reference_tokenizer(texts):
    assert CODEC.encode(to_binary_array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=8),
        max_size=4,
    )
)
def test_decode_matches_reference_tokenizer(id_lists):
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert (
        CODEC.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_encode_never_emits_tokens_unreachable_by_merges():
    config = json.loads(Path(TOKENIZER_PATH).read_text())
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["aa", "a"]]
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*base_tokens, *map("".join, merges)])
    }
    config["model"].update(vocab=vocabulary, merges=merges)
    config_json = json.dumps({**config, "added_tokens": []})
    texts = ["abc", "aabc", "aaaaa", "aaab", "ababcab"]
    tokenizer = Tokenizer.from_str(config_json)
    assert BpeCodec(config_json.encode()).encode(
        to_binary_array(texts)
    ).to_pylist() == [expected_ids(t, tokenizer) for t in texts]


def test_encode_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 1000)
    for text in [generate_text(200, seed % 3) for seed in range(9)]:
        assert CODEC.encode(to_binary_array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, rows)), TOKENIZER_PATH
    )
    actual = (
        bpe.decode(encoded_df, TOKENIZER_PATH)
        .select("doc_id", "token_ids", "n_tokens", "decoded", "key")
        .collect()
    )
    expected = [
        (doc_id, ids := expected_ids(text), len(ids), text or "", "clash")
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>"
    )
    assert sorted(
        row.decoded
        for row in bpe.decode(encoded_df.coalesce(1), TOKENIZER_PATH).collect()
    ) == ["", "ab"]


def test_encode_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert bpe.encode(documents(spark, []), TOKENIZER_PATH).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), tokenizer_path(queries.WORD_TOKENIZER))


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample):
    def compute_digests(text):
        ids = expected_ids(text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    assert sort_rows(queries.bpe_round_trip(spark, sample).collect()) == sort_rows(
        expected
    )
