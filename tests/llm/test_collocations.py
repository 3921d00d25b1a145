import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import collocations, phrase_counts, queries, routing
from tallydock.llm.collocations import find_collocations, strongest
from tallydock.llm.phrase_counters import (
    NEVER_ACTIVE,
    get_cell_indices,
    count_active_phrases,
    merge_counters,
)
from tallydock.llm.phrase_counts import frequent_phrases
from tests.helpers import assert_same_rows, frame, losing_shuffles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_reference_sql,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)


def count_all_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    return counts


def brute_force_collocations(rows, min_count, max_words, top_k):
    counts = count_all_ngrams(
        [("und" if lang is None else lang, text) for lang, text in rows], max_words
    )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words) and 2 * count >= counts[lang, words[start:end]]
    }
    scored, ranks, result = [], Counter(), []
    for lang, words in candidates.keys() - subsumed:
        phrase_count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * phrase_count * phrase_count // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored.append(
            (lang, " ".join(words), phrase_count, left, right, counts[lang, ()], score)
        )
    for lang, *fields in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result += [(lang, ranks[lang], *fields)] * (ranks[lang] <= top_k)
    return result


def generate_small_vocab_corpus():
    """Generate texts from a small vocabulary, with some words so rare they only reach a threshold in the last shard."""
    rng = random.Random(0)
    words = [*"a A b é ｚ 😀 c d e f g h".split(), ".", "\t", "x,y", "\x0b"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [" ".join(rng.choices(words, weights, k=60)) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["New York City; la la la la"] * 4,
        generate_text(60_000, 0),
    ]
    return [
        (("en", None, "und", "", "two\nlines")[i % 5], text)
        for i, text in enumerate(texts)
    ] * 2


def test_phrase_is_counted_for_one_cycle_once_prefix_and_suffix_are_active():
    activation_steps = np.full(1 << 20, NEVER_ACTIVE, np.uint8)
    for step, phrase in [(1, "a"), (2, "b"), (1, "c"), (3, "a b"), (4, "b c")]:
        activation_steps[
            get_cell_indices(
                pa.array([f"{phrase}\nen".encode()]), len(activation_steps), 3
            )
        ] = step
    steps_by_phrase = {}
    for step in range(9):
        for key in merge_counters(
            count_active_phrases(
                pa.array([b"a b c d"]), pa.array([b"en"]), activation_steps, step, 3, 3
            )
        )["key"]:
            steps_by_phrase.setdefault(
                key.as_py().decode().removesuffix("\nen"), []
            ).append(step)
    unigram_steps = dict.fromkeys(["", *"abcd"], [0, 1, 2])
    assert steps_by_phrase == {
        **unigram_steps,
        "a b": [2, 3, 4],
        "b c": [2, 3, 4],
        "a b c": [4, 5, 6],
    }


@pytest.mark.parametrize(("shards", "max_cells"), [(1, 1 << 20), (2, 7)])
def test_counts_are_independent_of_sharding_hash_collisions_and_routing(
    spark, monkeypatch, shards, max_cells
):
    monkeypatch.setattr(phrase_counts, "BUCKET_TEXT_BYTES", 100_000)
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    result_df = frequent_phrases(
        frame(spark, "lang string, text string", generate_small_vocab_corpus()),
        "lang",
        3,
        3,
        shards,
        max_cells,
    )
    counts = count_all_ngrams(
        [(lang or "", text) for lang, text in generate_small_vocab_corpus()], 3
    )
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in counts.items()
        if count >= 3
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_edge_case_rows_and_ties_match_brute_force(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(collocations, "RANKED_AT_ONCE", 1)
    docs = with_clashing_columns(
        frame(spark, "lang string, text string", generate_small_vocab_corpus())
    )
    docs = docs.selectExpr("*", "1 AS group", "1 AS phrase", "1 AS count")
    result_df = strongest(
        find_collocations(docs, min_count=4, max_words=4, shards=2), 12
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_collocations(generate_small_vocab_corpus(), 4, 4, 12)
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**13 + 1
    left = 10**13 + 2
    right = 10**13 + 1
    counts = [
        ("en", "", 10**14),
        ("en", "a", left),
        ("en", "b", right),
        ("en", "a b", phrase_count),
    ]
    counts_df = frame(spark, "group string, phrase string, count bigint", counts)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert find_collocations(counts_df).collect() == [
        ("en", "a b", phrase_count, left, right, 10**14, 999_999)
    ]


@pytest.mark.parametrize("rows", [[], [("en", None)]])
def test_empty_or_null_input_returns_no_collocations(spark, rows):
    assert queries.top_collocations(
        spark, {"documents": frame(spark, "lang string, text string", rows)}
    ).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = brute_force_collocations(
        read_sample_rows(sample, "documents", "lang", "text"), 10, 3, 2000
    )
    assert sort_rows(queries.top_collocations(spark, sample).collect()) == sort_rows(
        expected
    )


def test_sample_corpus_matches_reference_sql_under_shuffle_loss(spark, sample, duck):
    expected = duck.sql(read_reference_sql("top_collocations"))
    with losing_shuffles(spark):
        assert_same_rows(
            result_df := queries.top_collocations(spark, sample), expected.fetchall()
        )
    assert result_df.columns == expected.columns
