import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest

from tallydock.llm import queries
from tallydock.llm.token_dataset import write_tokens
from tallydock.llm.token_shards import ShardReader
from tallydock.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)
from tests.llm.test_tokenizer_files import whole_text_encoder

TOKENIZER_PATH = tokenizer_path(queries.WORD_TOKENIZER)
encode = whole_text_encoder(queries.WORD_TOKENIZER)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    dataset = write_tokens(
        docs,
        str(tmp_path / "with space"),
        TOKENIZER_PATH,
        70_000,
        sequence_length=16,
        batch_rows=50,
    )
    actual = dataset.documents().orderBy("start").collect()
    expected = [(doc_id, [*encode(text), 70_000]) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_sequences_support_zero_copy_random_access_across_shards(spark, tmp_path):
    texts = [f"{generate_text(5, seed)} " * 40_000 for seed in range(3)]
    docs = documents(spark, enumerate(texts))
    dataset = write_tokens(
        docs, str(tmp_path / "set"), TOKENIZER_PATH, 2, batch_rows=7, file_tokens=1
    )
    shards = dataset.manifest().orderBy("first_token").collect()
    assert len(shards) > 1

    table = pa.concat_tables(
        pa.ipc.open_stream(tmp_path / "set" / shard.file).read_all() for shard in shards
    )
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 2048)
    input_ids, attention_mask = (
        table[name].combine_chunks().flatten()
        for name in ("input_ids", "attention_mask")
    )
    expected = [
        token
        for seed in range(3)
        for token in [*encode(generate_text(5, seed)) * 40_000, 2]
    ]
    assert input_ids.filter(attention_mask).to_pylist() == expected
    for index in (0, 8, shards[1].first_sequence, len(table) - 1):
        assert dataset.sequence(index).to_pylist() == table.slice(index, 1).to_pylist()
    with pytest.raises(IndexError):
        dataset.sequence(len(table))

    with ShardReader(
        f"{dataset.path}/{shards[0].file}", shards[0].batch_offsets
    ) as reader:
        allocated_before = pa.total_allocated_bytes()
        row = reader.sequence(9)
        assert pa.total_allocated_bytes() <= allocated_before and len(row) == 1


def test_ignores_orphan_shard_and_rejects_existing_output_directory(spark, tmp_path):
    docs = documents(spark, [(1, "one")])
    dataset = write_tokens(docs, str(tmp_path / "set"), TOKENIZER_PATH, 2)
    (tmp_path / "set" / "tokens-000000-0000-lost.arrows").write_bytes(b"half a file")
    assert [row.doc_id for row in dataset.documents().collect()] == [1]
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path / "set"), TOKENIZER_PATH, 2)


def test_empty_input_writes_no_shards(spark, tmp_path):
    dataset = write_tokens(
        documents(spark, []), str(tmp_path / "set"), TOKENIZER_PATH, 2
    )
    assert dataset.manifest().collect() == dataset.documents().collect() == []


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, sample):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(sample, "documents", "doc_id", "text")):
        ids = [*encode(text), queries.END_ID]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert sort_rows(queries.token_files(spark, sample).collect()) == sort_rows(
        expected
    )
