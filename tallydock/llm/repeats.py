"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

A suffix array over the whole corpus would not fit on one machine. However, suffixes that share their first ``length``
bytes also share the minimizer of that prefix, so the array can be partitioned into one small array per minimizer:

1. Texts are split into overlapping *segments*, runs of suffixes with the same minimizer. Most minimizers occur only
   once in the corpus, so their segments are filtered out. Segments are also deduplicated within each chunk of texts.
2. Segments are shuffled by minimizer. Among identical segments, all but the first are repeats in full. The suffixes of
   the remaining segments are sorted, and a longest-previous-factor array identifies those with an earlier match.
3. A minimizer with many segments is a *skewed* key. Its identical segments are aggregated before the shuffle. If it is
   still skewed, the rest are split again using longer n-grams and finally whole windows, leaving one segment per key.

Hashes are used only for partitioning. Everything that is removed has been compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    chunk_ranges,
    change_mask,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from tallydock.llm.frequencies import FrequencyLookup, map_with_frequencies
from tallydock.llm.identity import (
    DOCUMENT_KEY_TYPE,
    document_key,
    pack_with_key,
    unpack_with_text,
)
from tallydock.llm.minimizers import cut_segments
from tallydock.llm.suffix_array import longest_previous_factors, suffix_array
from tallydock.operators.joins import join_lookup
from tallydock.runtime.scratch import (
    BoundedFrame,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

# Memory limit for the suffixes of one suffix array, each truncated to the repeat length.
ARRAY_BYTES = 48 * 1024 * 1024
GROUP_BYTES = 1024 * 1024

# Skew thresholds in segments per key, before and after identical segments are aggregated.
_FEW_SEGMENTS, _MOST_SEGMENTS = 64, 1024
_MIN_GRAM_LENGTH = 16
_SHARED_ARRAY_SUFFIXES = 8192
_SPANS_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start bigint, end bigint"


class Repeat(NamedTuple):
    """A rule matching ``length``-byte substrings that also occur earlier, or anywhere else if ``keep_first`` is false."""

    length: int
    keep_first: bool = True


def find_repeats(docs: DataFrame, length: int, keep_first: bool = True) -> DataFrame:
    """Find repeated substrings, returning each row's ``doc_id``, ``n_bytes``, ``removed`` (maximal ``[start, end)``
    byte spans) and ``kept`` (the remaining bytes).

    A byte is removed if it is part of a ``length``-byte substring that also starts earlier, either in a document with
    a lower id or at a lower offset in the same document. If ``keep_first`` is false, later occurrences count too.
    Matches may overlap, never cross documents, and are evaluated against the original input.

    Null text is treated as empty, and null ids sort last. Very long texts are held in memory whole, in several copies.
    Rows with the same id and text share a position, so neither is earlier, but each counts as an occurrence. Other
    columns are ignored, and empty input gives an empty result.
    """
    marked_df = mark_repeats(
        docs.select("doc_id", "text"), removed=Repeat(length, keep_first)
    )
    n_bytes = F.octet_length("bytes").cast("bigint").alias("n_bytes")
    return marked_df.select(
        "row.doc_id", n_bytes, "removed", bytes_without("removed").alias("kept")
    )


def drop_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Remove the later occurrences that ``find_repeats`` detects from each document, preserving all columns.

    Documents reduced to whitespace are dropped, documents without repeats are unchanged, and ``n_chars`` is
    recomputed.
    """
    marked_df = mark_repeats(docs, removed=Repeat(length))
    is_unchanged = F.size("removed") == 0
    # Use explode so the new text is computed once; a separate filter would evaluate it again.
    cleaned_text = F.explode(
        F.filter(
            F.array(text_without("removed")),
            lambda text: is_unchanged | text.rlike(r"\S"),
        )
    )
    return unpack_with_text(
        marked_df.select("row", cleaned_text.alias("left")), F.col("left")
    )


def mark_repeats(docs: DataFrame, **repeats: Repeat) -> DataFrame:
    """Return each ``row`` as a struct, its text as ``bytes``, and one column of repeated spans per keyword argument."""
    marked_df = pack_with_key(docs)
    for name, repeat in repeats.items():
        if repeat.length < 1:
            raise ValueError("a repeat has at least one byte")
        path = (create_scratch_folder(docs.sparkSession) / "spans").path
        with scratch_scope(docs.sparkSession):
            _repeated_spans(docs, *repeat).write.parquet(path)
        spans_df = _merge_spans(
            docs.sparkSession.read.schema(_SPANS_SCHEMA).parquet(path)
        ).withColumnRenamed("removed", name)
        marked_df = marked_df.join(spans_df, "doc", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    return marked_df.withColumn("bytes", _text_to_bytes("row.text"))


def bytes_without(spans_col: str) -> Column:
    """Return the bytes outside the spans in ``spans_col``, for use on the output of :func:`mark_repeats`."""
    return _bytes_outside_spans(lambda _: F.col(spans_col)).cast("binary")


def text_without(spans_col: str) -> Column:
    """Return the text outside the spans as valid UTF-8: a character is removed if its last byte is. Null stays null."""

    def align_spans(content: Column) -> Column:
        def align_span(span: Column) -> Column:
            return F.struct(
                *(
                    _character_start(content, span[field]).alias(field)
                    for field in ("start", "end")
                )
            )

        return F.transform(spans_col, align_span)

    return F.when(F.size(spans_col) == 0, F.col("row.text")).otherwise(
        _bytes_outside_spans(align_spans)
    )


def _repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    fragments_df = docs.select(
        document_key().alias("doc"),
        F.lit(0).cast("bigint").alias("start"),
        _text_to_bytes("text"),
    )
    span_dfs, candidate_dfs, total_bytes = [], [], 0
    for gram_length in sorted(
        {
            min(max(_MIN_GRAM_LENGTH, length // 6), (length + 1) // 2),
            length - length // 12,
            length,
        }
    ):
        segments = materialize(
            _recurring_segments(fragments_df, length, gram_length, keep_first),
            size="sum(length(text))",
        )
        total_bytes += segments.figures["size"] or 0
        span_dfs.append(
            segments.frame.where("key IS NULL").select("doc", "start", "end")
        )
        unskewed_df, skewed_df = _split_skewed_keys(
            segments.where("key IS NOT NULL"), length, _FEW_SEGMENTS
        )
        candidate_dfs.append(unskewed_df)
        if skewed_df is None:
            break

        first_occurrence = F.min(F.struct("doc", "start", "end")).alias("first")
        aggregated_df = skewed_df.groupBy("key", "periodic", "text").agg(
            first_occurrence, F.count("*").alias("copies")
        )
        deduped = materialize(
            aggregated_df.select("first.*", "key", "periodic", "text", "copies")
        )
        retained_df = deduped.frame if keep_first else deduped.frame.where("copies = 1")
        span_dfs.append(
            skewed_df.select("doc", "start", "end").join(
                retained_df, ["doc", "start"], "left_anti"
            )
        )
        unskewed_df, skewed_df = (
            _split_skewed_keys(deduped, length, _MOST_SEGMENTS)
            if gram_length < length
            else (deduped.frame, None)
        )
        candidate_dfs.append(unskewed_df.drop("copies"))
        if skewed_df is None:
            break
        fragments_df = skewed_df.select("doc", "start", "text")

    bucketed_df = reduce(DataFrame.unionByName, candidate_dfs).withColumn(
        "group", F.pmod("key", F.lit(total_bytes // GROUP_BYTES + 1))
    )
    matched_df = bucketed_df.groupBy("group").applyInArrow(
        lambda group: _find_group_repeats(group, length, keep_first), _SPANS_SCHEMA
    )
    return reduce(DataFrame.union, span_dfs, materialize(matched_df).frame)


def _split_skewed_keys(
    segments: BoundedFrame, length: int, most: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split segments into those with unskewed keys and those with skewed keys (``None`` if there are none).

    A key is skewed if it has more than ``most`` segments, or has several that together do not fit in one suffix array.
    """
    n_suffixes = F.sum(F.col("end") - F.col("start") - length + 1)
    is_skewed = (
        (n_suffixes * length > ARRAY_BYTES) & (F.count("*") > 1) | (F.count("*") > most)
    ).alias("crowded")
    skewed_keys = materialize(
        segments.frame.groupBy("key").agg(is_skewed).where("crowded").select("key")
    )
    if not skewed_keys.rows:
        return segments.frame, None
    return tuple(
        join_lookup(segments.frame, skewed_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )


def _recurring_segments(
    fragments_df: DataFrame, length: int, gram_length: int, keep_first: bool
) -> DataFrame:
    """Return the segments of ``fragments_df`` whose minimizer occurs more than once.

    Segments are deduplicated within each chunk. Those confirmed as repeats this way have a null key and text.
    """

    def get_minimizer_keys(chunk: pa.Table) -> np.ndarray:
        return cut_segments(*flatten_bytes(chunk["text"]), length, gram_length).keys

    def extract_recurring(chunk: pa.Table, frequency: FrequencyLookup) -> pa.Table:
        data, offsets = flatten_bytes(chunk["text"])
        segments = cut_segments(data, offsets, length, gram_length)
        is_recurring = (frequency(segments.keys) > 0) | segments.periodic
        rows, starts, ends, keys, periodic = (
            column[is_recurring] for column in segments
        )
        shift = chunk["start"].to_numpy()[rows] - offsets[rows]
        content = data.tobytes()
        texts = pa.array(
            (content[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
            pa.binary(),
        )
        span_columns = {
            "doc": chunk["doc"].take(rows),
            "start": starts + shift,
            "end": ends + shift,
        }
        candidates = pa.table(
            {
                **span_columns,
                "key": keys.view(np.int64),
                "periodic": periodic,
                "text": texts,
            }
        )
        distinct, duplicates = _split_duplicate_segments(candidates, keep_first)
        return pa.concat_tables(
            [distinct, duplicates.select(list(span_columns))], promote_options="default"
        )

    schema = f"{_SPANS_SCHEMA}, key bigint, periodic boolean, text binary"
    return map_with_frequencies(
        fragments_df,
        get_minimizer_keys,
        extract_recurring,
        schema,
        bytes_per_key=(length - gram_length) / 2 + 1,
    )


def _find_group_repeats(group: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Find repeated spans in a group holding all segments of its keys. Keys with few suffixes share a suffix array."""
    distinct, duplicates = _split_duplicate_segments(group, keep_first)
    _, key_indices, key_counts = np.unique(
        distinct["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    segments = distinct.filter(
        (key_counts[key_indices] > 1) | distinct["periodic"].to_numpy()
    ).sort_by("key")
    key_offsets = np.append(
        np.flatnonzero(change_mask(segments["key"].to_numpy())), len(segments)
    )
    suffix_offsets = lengths_to_offsets(
        segments["end"].to_numpy() - segments["start"].to_numpy() - length + 1
    )
    matches = [
        _match_with_suffix_array(
            segments[key_offsets[start] : key_offsets[end]], length, keep_first
        )
        for start, end in chunk_ranges(
            suffix_offsets[key_offsets], _SHARED_ARRAY_SUFFIXES
        )
    ]
    return pa.concat_tables([duplicates.select(["doc", "start", "end"]), *matches])


def _split_duplicate_segments(
    segments: pa.Table, keep_first: bool
) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each distinct segment, and the exact duplicates that count as repeats."""
    ranks = _corpus_order(segments)
    order = np.argsort(ranks)
    text_ids = segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        text_ids[order], return_index=True, return_counts=True
    )
    is_duplicate = (
        ranks > ranks[order[first_indices]][text_ids]
        if keep_first
        else counts[text_ids] > 1
    )
    return segments.take(order[first_indices]), segments.filter(is_duplicate)


def _corpus_order(segments: pa.Table) -> np.ndarray:
    """Return the dense rank of each segment by its position in the corpus."""
    doc_rank, tiebreaker = (field.to_numpy() for field in segments["doc"].flatten())
    return np.unique(
        np.column_stack([doc_rank, tiebreaker, segments["start"].to_numpy()]),
        axis=0,
        return_inverse=True,
    )[1]


def _match_with_suffix_array(
    segments: pa.Table, length: int, keep_first: bool
) -> pa.Table:
    segments = segments.take(np.argsort(_corpus_order(segments)))
    data, offsets = flatten_bytes(segments["text"])
    suffix_counts = np.diff(offsets) - length + 1
    suffix_starts = ranges(offsets[:-1], suffix_counts)

    order, lcp = suffix_array(data, suffix_starts, length)
    match_lengths = longest_previous_factors(order, lcp, length)
    if not keep_first:
        match_lengths = np.maximum(
            match_lengths, longest_previous_factors(-order, lcp, length)
        )
    repeated = np.sort(order[match_lengths >= length])

    rows = parent_indices(lengths_to_offsets(suffix_counts))[repeated]
    run_starts = np.flatnonzero(change_mask(rows, repeated - np.arange(len(repeated))))
    span_starts = (
        suffix_starts[repeated] - offsets[rows] + segments["start"].to_numpy()[rows]
    )[run_starts]
    span_ends = span_starts + np.diff(run_starts, append=len(repeated)) + length - 1
    return pa.table(
        {
            "doc": segments["doc"].take(rows[run_starts]),
            "start": span_starts,
            "end": span_ends,
        }
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted list per document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn("opens", F.col("start") > prev_max_end)
    runs = flagged_df.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "doc", "run"
    )
    merged_df = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_df.groupBy("doc").agg(
        F.array_sort(F.collect_list("span")).alias("removed")
    )


def _text_to_bytes(text: str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary").alias("text")


def _bytes_outside_spans(get_spans: Callable[[Column], Column]) -> Column:
    """Concatenate the parts of the ``bytes`` column outside the sorted spans returned by ``get_spans``.

    Every reference to the column would copy it, so it is bound to a lambda variable once and reused for all spans.
    """

    def remove_spans(content: Column) -> Column:
        spans = get_spans(content)
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.octet_length(content)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    return F.transform(F.array("bytes"), remove_spans)[0]


def _character_start(content: Column, place: Column) -> Column:
    """Move the byte offset ``place`` back to a UTF-8 character boundary, skipping up to three continuation bytes."""
    is_continuation = [
        F.substring(content, place - i + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        for i in range(3)
    ]
    return F.greatest(
        F.lit(0),
        place
        - F.when(~is_continuation[0], 0)
        .when(~is_continuation[1], 1)
        .when(~is_continuation[2], 2)
        .otherwise(3),
    )
