from functools import partial

import pyarrow.parquet as pq

from tallydock.llm import queries
from tallydock.llm.token_counts import count_tokens
from tallydock.llm.tokenizer_files import tokenizer_path
from tallydock.runtime.concurrency import run_concurrently
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)
from tests.llm.test_tokenizer_files import whole_text_encoder


def expected_counts(rows, name=queries.PIECE_TOKENIZER):
    return [
        (doc_id, len((text or "").encode()), len(whole_text_encoder(name)(text)))
        for doc_id, text in rows
    ]


def assert_counted(spark, rows, cache, name=queries.PIECE_TOKENIZER):
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), tokenizer_path(name), str(cache)
    )
    assert sort_rows(counts_df.collect()) == sort_rows(expected_counts(rows, name))


def test_counts_tokens_in_edge_case_rows(spark, tmp_path, as_if_huge):
    assert_counted(spark, make_edge_case_rows(), tmp_path / "cache")


def test_cache_adds_only_distinct_misses_per_tokenizer(spark, tmp_path):
    initial_rows = [(1, "a cat"), (2, "a cat"), (3, None), (4, "")]
    calls = [
        (initial_rows, queries.PIECE_TOKENIZER, 2),
        (initial_rows, queries.PIECE_TOKENIZER, 2),
        ([(5, "a cat"), (6, "a dog")], queries.PIECE_TOKENIZER, 3),
        (initial_rows, queries.BYTE_TOKENIZER, 5),
    ]
    for rows, name, expected_entries in calls:
        assert_counted(spark, rows, tmp_path / "cache", name)
        assert len(pq.read_table(tmp_path / "cache")) == expected_entries


def test_concurrent_jobs_share_cache(spark, tmp_path):
    job_inputs = [
        [(n, f"text {n}") for n in range(start, start + 50)] for start in (0, 20, 40)
    ]
    run_concurrently(
        spark,
        [
            partial(assert_counted, spark, rows, tmp_path / "cache")
            for rows in job_inputs
        ],
    )
    assert len(set(pq.read_table(tmp_path / "cache")["digest"].to_pylist())) == 90


def test_no_rows(spark, tmp_path):
    assert_counted(spark, [], tmp_path / "cache")


def test_sample_corpus_counts_match_reference_tokenizer(spark, sample):
    counts = expected_counts(read_sample_rows(sample, "documents", "doc_id", "text"))
    expected = [(*row, row[2] > 4096) for row in counts]
    assert sort_rows(queries.token_counts(spark, sample).collect()) == sort_rows(
        expected
    )
