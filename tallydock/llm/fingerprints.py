"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms with mid-range inverse document frequency (IDF). A signature is the hash of a text's
sorted, distinct lexicon terms, so it is robust to reordering, repetition, stop words and typos. Additional signatures
use increasingly sparse random subsets of the lexicon, and each is unaffected by edits to terms outside its subset.

A text with low lexicon coverage is supplemented with its rarest out-of-lexicon terms. This keeps a large cluster of
near duplicates, which makes its own terms common, comparable with its edited versions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm import arrays
from tallydock.llm.tasks import SLICE_BYTES, ship_package, make_text_udf, to_valid_utf8
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import materialize

# Subset i samples each term with probability 2 ** (-i / 4), so there are suitable subsets for any text length.
NUM_SUBSETS = 48
_SUBSETS_PER_HALVING = 4
_SUBSETS_COMPARED = 12

_MAX_BUFFERED_TERMS = 1 << 21
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the terms within an IDF range.

    ``common`` holds the hashes and document frequencies of terms that occur in more than ``most_holders`` texts.
    """

    spark: SparkSession
    terms: Broadcast[np.ndarray]
    common: Broadcast[tuple[np.ndarray, np.ndarray]]
    most_holders: float

    def signatures(
        self, text: Column | str, min_terms: int = 5, min_coverage: float = 0.5
    ) -> Column:
        """Return a text's fingerprint: an array of ``NUM_SUBSETS`` signatures, the first over the full lexicon.

        A signature is 0 if the text has no term in that subset; null or empty text yields all zeros. If the fraction
        of a text's terms in the lexicon is below ``min_coverage``, or their count is below ``min_terms``, its rarest
        other terms are added, along with all of similar frequency. Set both to 0 to use only lexicon terms. Long
        texts are not truncated and need about 10 bytes of memory per input byte.
        """
        terms = self.terms
        common = self.common
        max_doc_freq = self.most_holders

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return _sign(
                *_select_signature_terms(
                    texts,
                    terms.value,
                    common.value,
                    max_doc_freq,
                    min_terms,
                    min_coverage,
                )
            )

        return make_text_udf(
            self.spark, compute_signatures, "array<bigint>", streamed=False
        )(text)


def fit_lexicon(
    docs: DataFrame,
    min_idf: float = 2.0,
    max_idf: float = 10.0,
    max_terms: int = 1 << 24,
) -> Lexicon:
    """Build a lexicon of the terms in ``text`` whose IDF, ln(texts / texts with the term), is in the given range.

    Terms are lowercased runs of letters and digits. Duplicate texts count once, null is treated as empty text, and
    empty input yields an empty lexicon. Regardless of corpus size, the lexicon is bounded by ``exp(max_idf)`` times
    the average number of distinct terms per text. It is broadcast to every task at 8 bytes per term, so exceeding
    ``max_terms`` raises ``ValueError``; it is never truncated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partial_counts = _distinct_texts(docs).mapInArrow(
        _count_terms, "term bigint, holders bigint"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))
    term_stats = materialize(
        doc_freqs, texts="coalesce(max(if(term IS NULL, holders, NULL)), 0)"
    )
    min_doc_freq, max_doc_freq = (
        term_stats.figures["texts"] * math.exp(-idf) for idf in (max_idf, min_idf)
    )
    retained_terms = term_stats.frame.where(
        F.col("term").isNotNull() & (F.col("holders") >= min_doc_freq)
    )
    if (size := retained_terms.count()) > max_terms:
        raise ValueError(
            f"the lexicon holds {size} terms; lower max_idf, or raise max_terms"
        )
    terms, counts = (column.to_numpy() for column in retained_terms.toArrow().columns)
    order = np.argsort(terms.view(np.uint64))
    terms = terms.view(np.uint64)[order]
    counts = counts[order]
    is_common = counts > max_doc_freq
    broadcast = spark.sparkContext.broadcast
    return Lexicon(
        spark,
        broadcast(terms[~is_common]),
        broadcast((terms[is_common], counts[is_common])),
        max_doc_freq,
    )


def signatures_to_hex(signatures: Column | str) -> Column:
    return F.lower(
        F.array_join(F.transform(signatures, lambda signature: F.hex(signature)), "-")
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures in the sparsest subsets where either text has a term.

    These subsets contain about two terms each, so the result approximates the squared Jaccard similarity of the term
    sets. Two texts with no terms have similarity 1.
    """
    matches = F.zip_with(left, right, lambda x, y: F.when((x != 0) | (y != 0), x == y))
    compared = F.slice(F.reverse(F.array_compact(matches)), 1, _SUBSETS_COMPARED)
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(compared, False)), F.size(compared)),
        F.lit(1.0),
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``text``, comparing full texts only when their hash occurs more than once."""
    texts = docs.select(to_valid_utf8("text").alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    duplicate_digests = materialize(
        texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    )
    joined = join_lookup(texts, duplicate_digests, ["digest"], "left")
    unique, duplicates = (
        joined.where(condition).select("text")
        for condition in ("copies IS NULL", "copies IS NOT NULL")
    )
    return unique.union(duplicates.distinct())


def _term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts.cast(pa.string())))
    starts, ends, term_offsets = arrays.find_byte_class_runs(
        _IS_TERM_BYTE[data], offsets
    )
    return arrays.sort_unique_segments(
        arrays.hash_spans(data, starts, ends), term_offsets
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term. The row with a null term holds the number of texts."""

    def aggregate_terms(term_arrays: list[np.ndarray]) -> pa.RecordBatch:
        terms, doc_freqs = np.unique(np.concatenate(term_arrays), return_counts=True)
        return pa.record_batch({"term": terms.view(np.int64), "holders": doc_freqs})

    buffer, n_texts = [], 0
    for batch in batches:
        n_texts += len(batch)
        for start, end in arrays.chunk_ranges(
            arrays.flatten_bytes(batch["text"])[1], SLICE_BYTES
        ):
            buffer.append(_term_sets(batch["text"][start:end])[0])
            if sum(map(len, buffer)) >= _MAX_BUFFERED_TERMS:
                yield aggregate_terms(buffer)
                buffer = []
    if buffer:
        yield aggregate_terms(buffer)
    yield pa.record_batch({"term": pa.nulls(1, pa.int64()), "holders": [n_texts]})


def _isin_sorted(terms: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    return (
        vocab.take(np.searchsorted(vocab, terms), mode="clip") == terms
        if len(vocab)
        else terms != terms
    )


def _select_signature_terms(
    texts: pa.Array,
    lexicon: np.ndarray,
    common: tuple[np.ndarray, np.ndarray],
    max_doc_freq: float,
    min_terms: int,
    min_coverage: float,
) -> tuple[np.ndarray, np.ndarray]:
    terms, offsets = _term_sets(texts)
    is_selected = _isin_sorted(terms, lexicon)
    deficit = np.maximum(np.diff(offsets) * min_coverage, min_terms) - arrays.sums(
        is_selected.astype(np.int64), offsets
    )
    text_indices = arrays.parent_indices(offsets)
    candidates = np.flatnonzero(~is_selected & (deficit > 0)[text_indices])

    # Terms too rare for the lexicon are treated as having a document frequency of 0.
    (common_terms, common_doc_freqs), doc_freqs = common, np.zeros(
        len(candidates), np.int64
    )
    is_common = _isin_sorted(terms[candidates], common_terms)
    doc_freqs[is_common] = common_doc_freqs[
        np.searchsorted(common_terms, terms[candidates[is_common]])
    ]
    text_indices = text_indices[candidates]
    ranks = arrays.ranges(
        np.zeros(len(texts), np.int64), np.bincount(text_indices, minlength=len(texts))
    )
    needed = np.lexsort((doc_freqs, text_indices))[ranks < deficit[text_indices]]
    cutoffs = np.zeros(len(texts), np.int64)
    np.maximum.at(cutoffs, text_indices[needed], doc_freqs[needed])
    # A near-duplicate cluster raises the frequency of all its terms equally, so the terms it pushed out of the
    # lexicon differ in frequency by at most max_doc_freq.
    is_selected[candidates] = doc_freqs <= cutoffs[text_indices] + max_doc_freq
    selected_indices = np.flatnonzero(is_selected)
    return terms[selected_indices], np.searchsorted(selected_indices, offsets)


def _sign(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    n_texts = len(offsets) - 1
    signatures = np.empty((n_texts, NUM_SUBSETS), np.uint64)
    for subset, multiplier in enumerate(
        arrays.mix64(np.arange(NUM_SUBSETS)) | np.uint64(1)
    ):
        threshold = int(2 ** (64 - subset / _SUBSETS_PER_HALVING)) - 1
        members = np.flatnonzero(terms * multiplier <= np.uint64(threshold))
        subset_offsets = np.searchsorted(members, offsets)
        positions = arrays.ranges(
            np.zeros(n_texts, np.int64), np.diff(subset_offsets)
        ).astype(np.uint64)
        signatures[:, subset] = arrays.sums(
            arrays.mix64(terms[members] + positions * multiplier), subset_offsets
        )
    return arrays.list_array(
        signatures.ravel().view(np.int64), np.arange(n_texts + 1) * NUM_SUBSETS
    )
