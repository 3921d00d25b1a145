import math

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import permutation_index, queries
from tests.helpers import frame
from tests.llm.corpora import read_sample_rows, with_clashing_columns


def search(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    embeddings = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return sorted(
        queries.nearest_neighbours(
            spark, {"embeddings": with_clashing_columns(embeddings)}
        ).collect()
    )


def recall(rows, results):
    valid_rows = sorted(
        row
        for row in rows
        if row[1] and None not in row[1] and any(row[1]) and np.isfinite(row[1]).all()
    )
    ids = np.array([row[0] for row in valid_rows])
    vectors = np.array([row[1] for row in valid_rows])
    query_vectors = {
        query_id: vector for query_id, vector in zip(ids, vectors) if query_id % 20 == 0
    }
    scores = {
        query_id: dict(zip(ids, (vectors * vector).sum(axis=1)))
        for query_id, vector in query_vectors.items()
    }
    ground_truth = {
        (query_id, neighbour_id)
        for query_id, query_scores in scores.items()
        for neighbour_id in sorted(
            query_scores.keys() - {query_id},
            key=lambda vec_id: (-query_scores[vec_id], vec_id),
        )[:20]
    }
    assert len(results) == len(ground_truth)
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id][row.vec_id] for row in results], rel=1e-12
    )
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(
    "shape", ["sphere", "lengths", "clusters", "off centre", "crowd"]
)
def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch, shape):
    monkeypatch.setattr(permutation_index, "SHARD_ROWS", 2500)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 150)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 48))
    vectors = {
        "sphere": vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        "lengths": vectors * rng.lognormal(0, 0.7, (4000, 1)),
        "clusters": vectors * 0.4
        + rng.normal(size=(8, 48))[rng.integers(8, size=4000)],
        "off centre": vectors + 1,
        "crowd": np.where(
            np.arange(4000)[:, None] % 3, vectors, vectors[0] + vectors / 50
        ),
    }[shape]
    rows = list(enumerate(vectors.tolist()))
    assert recall(rows, search(spark, rows)) >= 0.9


def test_results_are_independent_of_shard_grouping(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_ROWS", 600)
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-2, 3, (3000, 12)).astype(float).tolist()
        )
    )
    baseline = search(spark, rows)
    monkeypatch.setattr(permutation_index, "TASKS_PER_CORE", 0)
    monkeypatch.setattr(permutation_index, "RACK_BYTES", 600_000)
    assert search(spark, rows) == baseline and recall(rows, baseline) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    rows = [
        (vec_id, [1.0, 0.5] if vec_id < 900 else [-0.1, vec_id / 1000])
        for vec_id in range(1000)
    ]
    assert recall(rows, search(spark, rows)) == 1


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    results = search(
        spark, rows + [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    )
    assert list(map(tuple, results)) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]


def test_each_embedding_size_is_searched_separately_even_if_not_sampled(spark):
    rng = np.random.default_rng(0)
    common_rows = list(enumerate(rng.normal(size=(300, 8)).tolist()))
    rare_rows = [
        (1000 + 20 * i, vector)
        for i, vector in enumerate(rng.normal(size=(3, 5)).tolist())
    ]
    embeddings = frame(
        spark, "vec_id bigint, embedding array<double>", common_rows + rare_rows
    )
    for sample_rows in (4, 400):
        index = permutation_index.build_index(embeddings, sample_rows=sample_rows)
        results = sorted(
            index.search(embeddings.where("vec_id % 20 = 0"), 20).collect()
        )
        assert (5 in index.pivots.value) == (sample_rows == 400)
        assert (
            recall(common_rows, results[:-6]) >= 0.9
            and recall(rare_rows, results[-6:]) == 1
        )


def test_query_reads_only_sharded_posting_lists_of_nearest_pivots(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_ROWS", 7)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 2)
    rows = enumerate(np.random.default_rng(0).normal(size=(600, 16)).tolist())
    embeddings = frame(spark, "vec_id bigint, embedding array<double>", rows)
    index = permutation_index.build_index(embeddings, postings=2)
    queries_df = embeddings.where("vec_id < 100")
    candidates_df = (
        index.visits(queries_df, 600, 0.005)
        .selectExpr("vec_id AS query_id", "pivot")
        .join(index.postings(), "pivot")
    )
    candidate_pairs = set(
        candidates_df.where("query_id != vec_id").select("query_id", "vec_id").collect()
    )
    assert (
        set(
            index.search(queries_df, 600, reach=0.005)
            .select("query_id", "vec_id")
            .collect()
        )
        == candidate_pairs
    )
    assert len(candidate_pairs) < 100 * 600 / 10


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_no_candidates_or_no_queries(spark, rows):
    assert search(spark, rows) == []


def test_recall_on_sample_embeddings(spark, sample):
    results = sorted(queries.nearest_neighbours(spark, sample).collect())
    assert (
        recall(read_sample_rows(sample, "embeddings", "vec_id", "embedding"), results)
        >= 0.9
    )
