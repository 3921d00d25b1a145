import hashlib
import random
import re
import time
from collections import Counter
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm import frequencies, queries, repeats
from tallydock.llm.arrays import flatten_bytes
from tallydock.llm.minimizers import cut_segments
from tallydock.llm.repeats import drop_repeats, find_repeats
from tallydock.llm.suffix_array import longest_previous_factors, suffix_array
from tallydock.runtime.scratch import materialize
from tests.llm.corpora import (
    documents,
    generate_text,
    count_document_shuffles,
    read_sample_rows,
    sort_rows,
    with_clashing_columns,
)


def brute_force_repeats(rows, length, keep_first):
    """Check every window and return (doc_id, byte count, removed ranges, kept bytes) for each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in sorted(rows)]
    windows = [
        [hash(text[pos : pos + length]) for pos in range(len(text) - length + 1)]
        for _, text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    result = []
    for (doc_id, text), doc_windows in zip(texts, windows):
        removal_mask = bytearray(len(text))
        for pos, window in enumerate(doc_windows):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[pos : pos + length] = b"x" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return result


def found(docs, length, keep_first):
    rows = find_repeats(docs, length, keep_first).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 4))
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(text, min_length):
    data = np.frombuffer((text + "$" * len(text)).encode(), np.uint8)
    order, lcp = suffix_array(data, np.arange(len(text)), len(text))
    assert list(order) == sorted(range(len(text)), key=lambda pos: text[pos:])
    expected_lengths = [
        max(
            (len(commonprefix([text[pos:], text[prev:]])) for prev in range(pos)),
            default=0,
        )
        for pos in order
    ]
    assert list(longest_previous_factors(order, lcp, min_length)) == [
        n if n >= min_length else 0 for n in expected_lengths
    ]


@pytest.mark.parametrize(("length", "gram"), [(1, 1), (9, 5), (40, 20), (40, 40)])
def test_every_window_is_in_one_segment_and_equal_windows_share_a_key(length, gram):
    texts = [
        generate_text(6000, 1),
        "",
        "short",
        "ab" * 900,
        generate_text(7000, 1),
        "x" * length,
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    key_by_window, positions = {}, []
    for row, start, end, key, is_periodic in zip(
        *cut_segments(data, offsets, length, gram)
    ):
        windows = [
            data[pos : pos + length].tobytes() for pos in range(start, end - length + 1)
        ]
        positions += [(row, start - offsets[row] + i) for i in range(len(windows))]
        assert {key_by_window.setdefault(window, key) for window in windows} == {key}
        assert is_periodic or len(set(windows)) == len(windows)
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text.encode()) - length + 1)
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_match_brute_force_with_skewed_keys(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 60 * 100)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 5000)
    monkeypatch.setattr(frequencies, "CHUNK_BYTES", 20_000)
    passage = generate_text(30, 0)
    boundary_text = "0123456789" + generate_text(20, 1).replace("é", "e")
    texts = [
        *(
            f"{generate_text(seed % 9, seed)} {passage} {generate_text(seed % 7, -seed)}"
            for seed in range(10, 130)
        ),
        *[generate_text(50, 2)] * 20,
        *(
            f"<{boundary_text[:59]}>",
            f"[{boundary_text[:59]}]",
            f"<{boundary_text[20:80]}>",
            f"[{boundary_text[20:80]}]",
        ),
        *(
            None,
            "",
            "a" * 60,
            "b" * 61,
            "abc" * 1000,
            f"{generate_text(20, 3)}|{generate_text(20_000, 3)}",
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    docs = with_clashing_columns(documents(spark, rows))
    assert found(docs, 60, keep_first) == sort_rows(
        brute_force_repeats(rows, 60, keep_first)
    )


def test_later_duplicates_are_removed_at_character_boundaries(spark, as_if_huge):
    passage = "the same twenty bytes"
    unchanged_rows = [
        (1, f"é{passage}é"),
        (4, None),
        (5, " "),
        *[(6, "a row that is there twice")] * 2,
    ]
    later_duplicates = [(2, f"©{passage}è"), (3, passage), (None, f"{passage}!")]
    docs = with_clashing_columns(documents(spark, unchanged_rows + later_duplicates))
    cleaned_df = drop_repeats(docs, 20)
    assert cleaned_df.dtypes == docs.dtypes and count_document_shuffles(cleaned_df) == 1
    expected = [
        (doc_id, text, text and len(text))
        for doc_id, text in [*unchanged_rows, (2, "è"), (None, "!")]
    ]
    assert sort_rows(
        cleaned_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "half and"), (3, " half"), (4, "half and half")]]
)
def test_no_repeats_across_document_boundaries_or_in_empty_input(spark, rows):
    assert found(documents(spark, rows), 10, False) == sort_rows(
        brute_force_repeats(rows, 10, False)
    )


def test_long_text_is_not_copied_per_span(spark):
    spans_expr = "transform(sequence(0L, 7999), n -> struct(n * 1000 + 1 AS start, n * 1000 + 999 AS end)) AS removed"
    spans_df = spark.range(1).selectExpr(
        "struct(repeat('é', 4000000 + int(id)) AS text) AS row", spans_expr
    )
    spans_df = materialize(spans_df.selectExpr("*", "binary(row.text) AS bytes")).frame
    start_time = time.monotonic()
    kept_bytes, text = spans_df.select(
        repeats.bytes_without("removed"), repeats.text_without("removed")
    ).first()
    assert (
        time.monotonic() - start_time < 6
        and bytes(kept_bytes).decode() == text == "é" * 8000
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    actual = sorted(queries.repeated_passages(spark, sample).collect())
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(rows, 400, False)
    ]
    for row, (_, text), (_, size, spans, kept_bytes) in zip(
        actual, sorted(rows), brute_force_repeats(rows, 200, True)
    ):
        end_offsets = accumulate(len(char.encode()) for char in text)
        kept_chars = [
            char
            for char, offset in zip(text, end_offsets)
            if not any(start < offset <= end for start, end in spans)
        ]
        assert (row.n_cut, row.text) == (size - len(kept_bytes), "".join(kept_chars))
