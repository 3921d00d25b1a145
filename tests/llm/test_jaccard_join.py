import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm import frequencies, jaccard_join, queries
from tallydock.llm.arrays import lengths_to_offsets
from tallydock.llm.components import connected_components
from tallydock.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tallydock.llm.signature_tree import SignatureTree
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    count_document_shuffles,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_links(sets, threshold_pct=80):
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    ]


def label_connected_components(labels, edges):
    labels = list(labels)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_groups(rows, shingle_size=5, threshold_pct=80):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, shingle_size) for _, text in rows]
    return sort_rows(
        zip(
            ids,
            map(len, sets),
            label_connected_components(ids, brute_force_links(sets, threshold_pct)),
        )
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", 2000)
    monkeypatch.setattr(frequencies, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(frequencies, "BUCKET_KEYS", 5000)


def make_near_duplicate_rows():
    """Build a near-threshold cluster, an edit chain, sliding windows, a shared prefix, duplicates and short texts."""
    base = generate_text(150, 1)
    shared_prefix = generate_text(60, 2)
    long_text_words = generate_text(400, 3).split()
    chain = [generate_text(100, 4)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        *(apply_random_edits(base, 1 + seed % 5, seed) for seed in range(120)),
        *chain,
        *(" ".join(long_text_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            f"{shared_prefix} {generate_text(seed % 20, seed)}"
            for seed in range(100, 160)
        ),
        *[generate_text(40, 5)] * 30,
        *(
            None,
            "",
            " \n",
            "",
            "One two",
            "one\tTWO ",
            "one two three",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
        ),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -50))


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=70),
    st.integers(1, 100),
)
@settings(deadline=None)
def test_signature_tree_pruning_keeps_all_similar_pairs(sets, threshold_pct):
    tree = SignatureTree(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(list(map(len, sets))),
    )
    edges = brute_force_links(sets, threshold_pct)
    assert sorted(zip(*tree.links(threshold_pct))) == edges
    assert list(
        tree.merge_groups(threshold_pct, np.arange(len(sets)))
    ) == label_connected_components(range(len(sets)), edges)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (45, 45),
        (50, 99),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").coalesce(2)
    ).frame.collect()
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(range(100), edges))
        if node != root
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_groups_match_brute_force_when_large_clusters_are_split(
    spark, small_tiles, any_size
):
    rows = make_near_duplicate_rows()
    assert sort_rows(
        near_duplicate_groups(documents(spark, rows)).collect()
    ) == brute_force_groups(rows)


def test_custom_shingle_size_and_threshold(spark, small_tiles):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefgh", k=rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    result_df = near_duplicate_groups(documents(spark, rows), words=2, percent=50)
    assert sort_rows(result_df.collect()) == brute_force_groups(rows, 2, 50)


def test_similar_pairs_finds_all_matches_between_distinct_shingle_sets(
    spark, small_tiles
):
    rows = make_near_duplicate_rows()
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text) for _, text in rows]
    canonical_ids = [
        ids[sets.index(shingle_set)] if shingle_set else doc_id
        for doc_id, shingle_set in zip(ids, sets)
    ]
    expected_pairs = {
        tuple(sorted((canonical_ids[a], canonical_ids[b])))
        for a, b in brute_force_links(sets)
        if sets[a] != sets[b]
    }
    pairs_df, members_df = similar_pairs(documents(spark, rows))
    assert sort_rows(pairs_df.collect()) == sort_rows(expected_pairs)
    assert sort_rows(members_df.collect()) == sort_rows(zip(ids, canonical_ids))


def test_keeps_one_document_per_group_with_edge_case_ids_and_clashing_columns(spark):
    long_text = generate_text(50_000, 1)
    expected_rows = [
        (1, long_text),
        (3, "twice"),
        (4, "one text"),
        (4, "another"),
        (None, "no id"),
        (5, None),
        (6, None),
    ]
    duplicate_rows = [
        (2, apply_random_edits(long_text, 500, 0)),
        (3, "twice"),
        (None, "ONE text"),
    ]
    docs = with_clashing_columns(documents(spark, expected_rows + duplicate_rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and count_document_shuffles(deduped_df) == 1
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_matches_brute_force(spark, rows):
    assert sort_rows(
        near_duplicate_groups(documents(spark, rows)).collect()
    ) == brute_force_groups(rows)


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    assert sort_rows(
        queries.near_duplicates(spark, sample).collect()
    ) == brute_force_groups(rows)
