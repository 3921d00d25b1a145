from contextlib import nullcontext

import pytest

import corpus_pipeline
from tallydock.runtime.scratch import materialize
from tallydock.sources.tables import read_table
from tests.helpers import losing_shuffles
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def run_stages(spark, docs, tables):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, tables)).frame)
    return results


@pytest.mark.parametrize("cluster", [nullcontext, losing_shuffles])
def test_each_stage_processes_previous_stage_output(spark, cluster):
    passage = generate_text(55, -1)
    clean = [
        (doc_id, generate_text(120, doc_id), "ab"[doc_id % 2])
        for doc_id in range(100, 140)
    ]
    low_quality = [
        (doc_id, f"{generate_text(1, doc_id)}!!! " * 50, "a")
        for doc_id in range(140, 160)
    ]
    duplicates = [
        (160, clean[0][1], "a"),
        (161, apply_random_edits(clean[1][1], 1, 0), "b"),
    ]
    overlapping = [
        (doc_id, f"{generate_text(60, doc_id)}{doc_id}{passage}", "a")
        for doc_id in (162, 163)
    ]
    docs = with_clashing_columns(
        documents(spark, clean + low_quality + duplicates + overlapping)
    )
    labels = spark.range(100, 160).selectExpr(
        "id AS doc_id", "int(id < 140) AS quality"
    )

    with cluster(spark):
        *stage_dfs, tokens_df = run_stages(spark, docs, {"labels": labels})
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, trimmed, mixed = (
        sorted(df.select("doc_id", "text", "source").collect()) for df in stage_dfs
    )
    assert filtered == clean + duplicates + overlapping
    assert deduplicated == clean + overlapping
    assert trimmed == [
        *clean,
        overlapping[0],
        (163, f"{generate_text(60, 163)}163", "a"),
    ]
    word_counts = {
        name: sum(len(text.split()) for _, text, source in mixed if source == name)
        for name in "ab"
    }
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.01)
    assert [row.round_trip for row in tokens_df.collect()] == [True] * len(mixed)


def test_pipeline_handles_sample_corpus_with_edge_case_rows(spark, sample):
    edge_cases_df = documents(spark, make_edge_case_rows())
    docs = read_table(spark, sample, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    rows = corpus_pipeline.run(
        spark, {"documents": docs, "labels": read_table(spark, sample, "labels")}
    ).collect()
    assert rows and all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )


def test_tokenize_overwrites_only_its_output_columns(spark):
    docs = documents(spark, [(1, None)]).selectExpr(
        "*", "'mine' AS decoded", "'old' AS round_trip"
    )
    (row,) = corpus_pipeline.tokenize(spark, docs, {}).collect()
    assert (row.decoded, row.round_trip, row.token_ids) == ("mine", True, [])


def test_no_documents(spark):
    tables = {
        "documents": documents(spark, []),
        "labels": spark.range(0).selectExpr("id AS doc_id", "1 AS quality"),
    }
    assert corpus_pipeline.run(spark, tables).collect() == []
