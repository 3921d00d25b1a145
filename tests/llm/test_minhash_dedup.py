import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallydock.llm import lookups, minhash_dedup, queries
from tallydock.llm.arrays import mix64, lengths_to_offsets
from tallydock.llm.minhash_dedup import drop_minhash_duplicates, minhash_groups
from tallydock.llm.minmax_hash import Banding, signatures
from tests.helpers import assert_same_rows, losing_shuffles
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    read_reference_sql,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)


def brute_force_dedup(rows, shingle_size, threshold_pct):
    """Return (doc_id, shingles, component, kept) rows using the exact Jaccard similarity of all overlapping pairs."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    inverted_index = defaultdict(list)
    sizes = []
    parents = list(range(len(rows)))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for row_idx, (_, text) in enumerate(rows):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        sizes.append(len(shingles))
        for other_idx, overlap in Counter(
            other_idx for shingle in shingles for other_idx in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + sizes[other_idx] - overlap
            ):
                low, high = sorted((find_root(row_idx), find_root(other_idx)))
                parents[high] = low
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    return [
        (row[0], sizes[i], rows[find_root(i)][0], row == rows[find_root(i)])
        for i, row in enumerate(rows)
    ]


def assert_matches_brute_force(spark, rows, shingle_size=3, threshold_pct=85):
    result_df = minhash_groups(
        with_clashing_columns(documents(spark, rows)), shingle_size, threshold_pct
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_dedup(rows, shingle_size, threshold_pct)
    )


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    # Each pair of 3-element sets shares 2 elements, giving a Jaccard similarity of 0.5.
    elements = mix64(np.arange(80_000)).reshape(-1, 4)
    offsets = lengths_to_offsets(np.full(len(elements), 3))
    left, right = (
        signatures(side.ravel(), offsets, 16)
        for side in (elements[:, :3], elements[:, 1:])
    )
    matches = left == right
    minhash_estimates = matches[:, :16].mean(axis=1)
    minmax_estimates = matches[:, [*range(8), *range(16, 24)]].mean(axis=1)
    assert (
        minmax_estimates.mean() == pytest.approx(0.5, abs=0.01)
        and minmax_estimates.var() < 0.75 * minhash_estimates.var()
    )


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 0.99, 1])
def test_banding_meets_target_false_negative_rate(similarity):
    banding = Banding.for_similarity(similarity, 1e-6)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-6
    assert 2 * banding.permutations == banding.bands * banding.rows


def test_hot_buckets_chains_and_threshold_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "TILE_WEIGHT", 4000)
    monkeypatch.setattr(minhash_dedup, "HOT_BUCKET", 20)
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 50)
    cluster = [
        apply_random_edits(generate_text(100, 0), seed % 5, seed) for seed in range(150)
    ]
    outliers = [
        apply_random_edits(variant, 1, seed)
        for variant in cluster[4::25]
        for seed in (1, 2)
    ]
    chain = [
        " ".join(generate_text(400, 1).split()[shift : shift + 100])
        for shift in range(0, 240, 6)
    ]
    words = generate_text(60, 2).split()
    at_threshold = (words[:22], words[:19])
    below_threshold = (words[30:52], words[30:48])
    texts = [
        *cluster,
        *outliers,
        *chain,
        *map(" ".join, at_threshold + below_threshold),
        *[generate_text(50, 3).upper()] * 60,
    ]
    assert_matches_brute_force(
        spark, [(hash((i,)) % 10**6, text) for i, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_rows(), (50, "ONE\ttext"), (51, "no  ID")]]
)
def test_empty_input_and_edge_case_rows_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_keeps_one_document_per_group_and_preserves_schema(spark):
    text = generate_text(200, 0)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (3, text),
                (2, apply_random_edits(text, 1, 0)),
                (4, None),
                (5, "a"),
                (5, "a"),
            ],
        )
    )
    deduped_df = drop_minhash_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [2, 4, 5]


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = brute_force_dedup(
        read_sample_rows(sample, "documents", "doc_id", "text"), 3, 85
    )
    assert sort_rows(queries.minhash_duplicates(spark, sample).collect()) == sort_rows(
        expected
    )


def test_sample_corpus_matches_reference_sql_under_shuffle_loss(spark, sample, duck):
    expected = duck.sql(read_reference_sql("shingle_components"))
    with losing_shuffles(spark):
        assert_same_rows(
            result_df := queries.minhash_duplicates(spark, sample), expected.fetchall()
        )
    assert result_df.columns == expected.columns
