import math
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tallydock.llm.arrays import hash_spans, mix64
from tallydock.llm.fingerprints import (
    NUM_SUBSETS,
    signatures_to_hex,
    fit_lexicon,
    signature_similarity,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def terms(text):
    return set(re.findall(r"[^\x00-/:-`{-\x7f]+", (text or "").lower()))


def compute_expected_signed_terms(texts, min_idf, max_idf, min_terms=5, min_share=0.5):
    """Compute the terms within the IDF range and each text's signature terms by brute force."""
    distinct_texts = {text or "" for text in texts}
    doc_freqs = Counter(term for text in distinct_texts for term in terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if min_idf <= math.log(len(distinct_texts) / count) <= max_idf
    }
    max_doc_freq = len(distinct_texts) * math.exp(-min_idf)
    signature_terms = []
    for doc_terms in map(terms, texts):
        fallback_freqs = {
            term: doc_freqs[term] * (doc_freqs[term] > max_doc_freq)
            for term in doc_terms - lexicon_terms
        }
        n_missing = math.ceil(
            max(len(doc_terms) * min_share, min_terms) - len(doc_terms & lexicon_terms)
        )
        cutoff = max(
            sorted(fallback_freqs.values())[: max(n_missing, 0)], default=-math.inf
        )
        signature_terms.append(
            doc_terms & lexicon_terms
            | {
                term
                for term, count in fallback_freqs.items()
                if count <= cutoff + max_doc_freq
            }
        )
    return lexicon_terms, signature_terms


@pytest.mark.parametrize(("min_terms", "min_share"), [(5, 0.5), (0, 0.75), (0, 0)])
def test_signatures_match_brute_force_above_and_below_min_share(
    spark, min_terms, min_share
):
    lexicon_words = generate_text(40, 0).split()
    stopwords = "the of and to in is".split()
    texts = [
        " ".join(
            [
                *lexicon_words[n % 30 : n % 30 + n % 9],
                *stopwords[: 2 + n % 5],
                f"typo{n}",
            ]
        )
        for n in range(90)
    ]
    docs = documents(spark, enumerate(texts * 2))
    signatures_col = fit_lexicon(docs, 1.8, 4).signatures("text", min_terms, min_share)
    actual = [row[1] for row in sorted(docs.select("doc_id", signatures_col).collect())]
    for signature_terms, signatures in zip(
        compute_expected_signed_terms(texts, 1.8, 4, min_terms, min_share)[1], actual
    ):
        encoded_terms = [
            np.frombuffer(term.encode(), np.uint8) for term in signature_terms
        ]
        hashes = sorted(
            int(hash_spans(term, np.array([0]), np.array([len(term)]))[0])
            for term in encoded_terms
        )
        for subset, multiplier in enumerate(
            (mix64(np.arange(NUM_SUBSETS)) | np.uint64(1)).tolist()
        ):
            members = [
                value
                for value in hashes
                if value * multiplier % 2**64 < 2 ** (64 - subset / 4)
            ]
            positional_hashes = np.array(
                [(value + i * multiplier) % 2**64 for i, value in enumerate(members)],
                np.uint64,
            )
            assert (
                signatures[subset] % 2**64
                == sum(mix64(positional_hashes).tolist()) % 2**64
            )


def test_exceeding_max_terms_raises_instead_of_truncating(spark):
    docs = documents(spark, [(1, "a b c")])
    assert len(fit_lexicon(docs, 0, 1, max_terms=3).terms.value) == 3
    with pytest.raises(ValueError, match="3 terms"):
        fit_lexicon(docs, 0, 1, max_terms=2)


def test_first_signatures_match_iff_selected_terms_match(spark):
    base_texts = [generate_text(12, seed) for seed in range(10)]
    texts = [
        *(f"the {base} of" for base in base_texts),
        *(
            f"{' '.join(reversed(base.upper().split()))}, {base}, typo{seed} the"
            for seed, base in enumerate(base_texts)
        ),
        *(f"the {base.split(' ', 1)[1]}" for base in base_texts),
        *("the", "of the", "the of", None, "?!"),
    ]
    lexicon_terms, signature_terms = compute_expected_signed_terms(texts, 1.5, 3)

    docs = documents(spark, enumerate(texts))
    lexicon = fit_lexicon(docs, 1.5, 3)
    assert len(lexicon.terms.value) == len(lexicon_terms)
    signatures = [
        row[1][0]
        for row in sorted(docs.select("doc_id", lexicon.signatures("text")).collect())
    ]
    assert [signatures.index(signature) for signature in signatures] == [
        signature_terms.index(term_set) for term_set in signature_terms
    ]
    assert signatures[0] == signatures[10] != signatures[20]


def test_similarity_decreases_with_edit_rate_across_text_lengths(spark):
    texts = [
        generate_text(n_words, seed) for seed, n_words in enumerate([40, 200, 3000] * 8)
    ]
    lexicon = fit_lexicon(documents(spark, enumerate(texts)), 0, 10)
    edit_rates = (0, 0.1, 0.5, 1)
    pairs = [
        (rate, text, apply_random_edits(text, int(rate * len(text.split())), 7))
        for text in texts
        for rate in edit_rates
    ]
    pairs_df = spark.createDataFrame(
        [(float(rate), *pair) for rate, *pair in pairs],
        "share double, a string, b string",
    )
    signatures_df = pairs_df.coalesce(1).select(
        "share", *(lexicon.signatures(name).alias(name) for name in "ab")
    )
    rows = signatures_df.select("share", signature_similarity("a", "b")).collect()
    unedited, lightly_edited, half_edited, fully_edited = (
        mean(row[1] for row in rows if row.share == rate) for rate in (0, 0.1, 0.5, 1)
    )
    assert (
        unedited == 1
        and lightly_edited > 0.75
        and 0.25 < half_edited < 0.6
        and fully_edited < 0.05
    )


def test_exact_duplicates_do_not_change_lexicon(spark, any_size):
    texts = [generate_text(30, seed) for seed in range(20)]
    baseline, with_duplicates = (
        fit_lexicon(documents(spark, enumerate(corpus)))
        for corpus in (texts, texts + texts[:2] * 15)
    )
    assert (
        len(baseline.terms.value) > 500
        and with_duplicates.terms.value.tolist() == baseline.terms.value.tolist()
    )


@pytest.mark.parametrize("edits", [0, 3, 8])
def test_similarity_is_preserved_when_a_third_of_rows_are_near_duplicates(spark, edits):
    # These words appear in no other text, so only the duplicates can raise their document frequency.
    original = " ".join(f"z{word}" for word in generate_text(280, "copied").split())
    unrelated_texts = [generate_text(280, seed) for seed in range(120)]
    duplicates = [apply_random_edits(original, edits, seed) for seed in range(60)]
    docs = documents(spark, enumerate(duplicates + unrelated_texts))
    rows = [
        (
            duplicate,
            original,
            " ".join(duplicate.split()[:210] + unrelated.split()[:70]),
            unrelated,
        )
        for duplicate, unrelated in zip(duplicates, unrelated_texts)
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string").coalesce(
        1
    )

    def compute_mean_similarities(lexicon):
        signatures_df = df.select(
            *(lexicon.signatures(name).alias(name) for name in "abcd")
        )
        return tuple(
            map(
                mean,
                zip(
                    *signatures_df.select(
                        *(signature_similarity("a", name) for name in "bcd")
                    ).collect()
                ),
            )
        )

    actual = compute_mean_similarities(fit_lexicon(docs))
    all_terms_baseline = compute_mean_similarities(fit_lexicon(docs, 0, 10))
    assert actual == all_terms_baseline
    original_similarity, edited_similarity, unrelated_similarity = actual
    assert original_similarity > edited_similarity > unrelated_similarity


def test_low_coverage_text_falls_back_to_rarest_out_of_lexicon_terms(spark):
    texts = [
        f"own{n} {'often seen here' if n < 8 else ''} the of and to in"
        for n in range(20)
    ]
    lexicon = fit_lexicon(documents(spark, enumerate(texts)))
    in_lexicon_prefix = "own0 own1 own2 own3 own4"
    suffixes = [
        "often seen here the of and to",
        "often seen here of and to in",
        "often seen the of and to in",
    ]
    query_docs = documents(
        spark, enumerate(f"{in_lexicon_prefix} {suffix}" for suffix in suffixes)
    )
    baseline, common_term_changed, rare_term_changed = (
        row[1]
        for row in sorted(
            query_docs.select("doc_id", lexicon.signatures("text")).collect()
        )
    )
    assert baseline == common_term_changed != rare_term_changed


def test_edge_case_rows_are_fingerprinted_even_with_empty_lexicon(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    for lexicon in (fit_lexicon(docs), fit_lexicon(documents(spark, []))):
        rows = (
            docs.withColumn("signed", lexicon.signatures("text"))
            .select("text", signatures_to_hex("signed"))
            .collect()
        )
        by_text = dict(rows)
        assert len(rows) == len(make_edge_case_rows()) and len(set(rows)) == len(
            by_text
        )
        assert (
            by_text[None]
            == by_text[""]
            == "-".join("0" * NUM_SUBSETS)
            != by_text["another"]
        )
