import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import queries
from tallydock.llm.network import fit_network, fit_temperature
from tallydock.llm.quality import fit_quality
from tallydock.llm.word_vectors import DIMENSIONS, fit_word_vectors, pool
from tallydock.sources.tables import read_table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)


def test_words_in_similar_contexts_get_similar_vectors(spark):
    sentences = [
        "the cat sleeps",
        "the dog sleeps",
        "prices rose sharply",
        *(generate_text(20, seed) for seed in range(30)),
    ]
    vectors = fit_word_vectors(documents(spark, enumerate(sentences)))
    words = (
        documents(spark, enumerate(["cat", "dog", "rose"]))
        .orderBy("doc_id")
        .toArrow()["text"]
    )
    cat, dog, rose = pool(words, vectors)[:, :DIMENSIONS]
    assert cat @ dog > 0.99 and cat @ rose < 0.6


def test_context_vectors_do_not_collide_in_large_vocabulary(spark):
    similar_words, unseen_words = (
        [f"{stem}{'x' * n}" for n in range(20)] for stem in ("Cat", "Yak")
    )
    sentences = [
        f"The {word} Sleeps"
        for i, word in enumerate(similar_words)
        for _ in range(1 + 10 * i)
    ]
    vectors = fit_word_vectors(
        documents(
            spark,
            enumerate([*sentences, *(generate_text(5000, seed) for seed in range(40))]),
            2,
        )
    )
    contexts, unseen_contexts = (
        pool(pa.array(words), vectors)[:, :DIMENSIONS]
        for words in (similar_words, unseen_words)
    )
    assert contexts @ contexts[0] == pytest.approx(1, abs=1e-5)
    assert not unseen_contexts.any()


def test_context_sums_and_pooling_match_brute_force(spark):
    texts = [
        "the cat, the dog.\n\nthe 12 cats",
        "a cat, a dog!! the end",
        "dog",
        "once only the",
    ]
    tokenized = [re.findall(r"[a-z]+|\d+|\n+|[^\w\s]+", text) for text in texts]
    doc_freq = Counter(word for words in tokenized for word in set(words))
    empty_model = fit_word_vectors(documents(spark, []))
    index_vectors = dict(
        zip(
            doc_freq,
            pool(pa.array(list(doc_freq)), empty_model)[:, DIMENSIONS : 2 * DIMENSIONS],
        )
    )
    neighbours = defaultdict(list)
    for left, right in (pair for words in tokenized for pair in pairwise(words)):
        neighbours[left].append(index_vectors[right])
        neighbours[right].append(index_vectors[left])
    centroid = np.mean(
        [
            vector
            for word in doc_freq
            if doc_freq[word] > 1
            for vector in neighbours[word]
        ],
        axis=0,
    )
    sums = {word: np.sum(neighbours[word] - centroid, axis=0) for word in doc_freq}
    context_vectors = {
        word: total / np.linalg.norm(total) * (doc_freq[word] > 1)
        for word, total in sums.items()
    }

    actual = pool(
        pa.array(texts),
        fit_word_vectors(documents(spark, enumerate(texts)), min_texts=2),
    )
    for words, pooled in zip(tokenized, actual):
        means = [
            np.mean([vectors[word] for word in words], axis=0)
            for vectors in (context_vectors, index_vectors)
        ]
        similarities = [
            sum(vectors[a] @ vectors[b] for a, b in pairwise(words))
            for vectors in (context_vectors, index_vectors)
        ]
        counts = np.array(list(Counter(words).values()))
        normalized_stats = np.array(
            [*similarities, len(counts), counts @ np.log(counts), counts.max() - 1]
        ) / len(words)
        expected = [
            *means[0],
            *means[1],
            *normalized_stats,
            *map(np.linalg.norm, means),
            np.log1p(len(words)),
        ]
        assert pooled == pytest.approx(expected, abs=1e-3)


def test_vocabulary_is_limited_to_labelled_docs_and_max_words(spark):
    labelled = [(doc_id, generate_text(500, doc_id // 2)) for doc_id in range(8)]
    labels = spark.range(8).selectExpr("id AS doc_id", "int(id < 4) AS quality")
    docs = documents(
        spark,
        labelled
        + [(doc_id, generate_text(500, doc_id // 2)) for doc_id in range(8, 40)],
    )
    full_vocab, capped_vocab = (
        fit_quality(docs, labels, max_words=limit).vectors.value.vocabulary
        for limit in (10**6, 640)
    )
    assert (
        len(full_vocab)
        == len({word for _, text in labelled for word in text.split()})
        > 640
        == len(capped_vocab)
    )


@pytest.mark.parametrize("rare_rows", [1, 2, 3, 4])
def test_calibration_requires_two_rows_per_label(rare_rows):
    labels = (np.arange(20) < rare_rows).astype(float)
    assert (fit_network(labels[:, None], labels).temperature == 1) == (rare_rows == 1)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000])
    assert ((network.probabilities(points[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scoring_handles_edge_case_rows_and_labels(spark):
    good_texts = [generate_text(40, seed) for seed in range(30)]
    bad_texts = [f"{generate_text(1, seed)}!!! " * 40 for seed in range(30)]
    docs = with_clashing_columns(
        documents(
            spark, [*enumerate(good_texts + bad_texts, 100), *make_edge_case_rows()]
        )
    )
    label_rows = [(doc_id, int(doc_id < 130)) for doc_id in range(101, 159)]
    label_rows += [(101, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    labels = with_clashing_columns(
        spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    )
    model = fit_quality(docs, labels, max_rows=40)
    rows = docs.select("text", model.score("text")).collect()
    scores = dict(rows)
    assert len(rows) == 60 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert (
        scores[good_texts[0]] > 0.9
        and scores[bad_texts[-1]] < 0.1
        and scores[None] == pytest.approx(scores[""])
    )


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled"), (2, None)]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs = documents(spark, rows)
    model = fit_quality(docs, spark.range(0).selectExpr("id AS doc_id", "1 AS quality"))
    assert [row[0] for row in docs.select(model.score("text")).collect()] == [
        0.5
    ] * len(rows)


def test_held_out_labels_are_predicted_without_leakage(spark, sample):
    rows = queries.quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    labels = dict(read_sample_rows(sample, "labels", "doc_id", "quality"))
    negatives, positives = (
        [row for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert (
        np.mean(
            [
                positive.score > negative.score
                for positive in positives
                for negative in negatives
            ]
        )
        > 0.97
    )
    assert (
        np.mean([row.predicted for row in positives]) > 0.97
        and np.mean([row.predicted for row in negatives]) < 0.4
    )

    flipped_labels = read_table(spark, sample, "labels").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    tables = {
        "documents": read_table(spark, sample, "documents"),
        "labels": flipped_labels,
    }
    assert sort_rows(queries.quality_scores(spark, tables).collect()) == sort_rows(rows)
