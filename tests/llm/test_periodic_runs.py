import re
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm import periodic_runs
from tallydock.llm.periodic_runs import find_runs, summarize_runs
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    sort_rows,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def brute_force_runs(words, min_length=6, min_repeats=4):
    """Try every period and return the periodic runs and the words left after collapsing them."""
    word_hashes = np.array([hash(word) for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_hashes[period:] == word_hashes[:-period],
                prepend=False,
                append=False,
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            periods.setdefault((int(starts[i]), int(lengths[i])), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, [
        word for pos, word in enumerate(words) if pos not in dropped_positions
    ]


def compute_expected_summary(words):
    runs, collapsed = brute_force_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    stats = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        len(runs),
        *stats,
        sha256(runs_csv.encode()).hexdigest(),
        sha256(" ".join(collapsed).encode()).hexdigest(),
    )


_REPEATS_STRATEGY = st.lists(
    st.tuples(st.text("abc", max_size=5), st.integers(1, 9)), max_size=6
)


@given(
    st.lists(st.tuples(_REPEATS_STRATEGY, st.integers(1, 5)), max_size=4),
    st.integers(1, 8),
    st.integers(2, 4),
)
@settings(deadline=None, max_examples=300)
def test_nested_and_overlapping_runs_match_brute_force(
    text_specs, min_length, min_repeats
):
    texts = [
        " ".join("".join(unit * count for unit, count in patterns) * repeats)
        for patterns, repeats in text_specs
    ]
    with patch.object(periodic_runs, "BLOCK_POSITIONS", 3):
        rows = periodic_runs._find_and_collapse_runs(
            pa.array(texts, pa.binary()), min_length, min_repeats
        ).to_pylist()
    actual = [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"].split())
        for row in rows
    ]
    assert actual == [
        brute_force_runs(text.split(), min_length, min_repeats) for text in texts
    ]


def test_collapsing_preserves_whitespace_and_other_columns(spark):
    long_run = "no " * 200_000
    rows = [
        (1, " Go\n\nla di la di\tla di la di la  end \n"),
        (2, None),
        (3, f"x {long_run}y {long_run}"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    runs_df = find_runs(docs.selectExpr("*", "1 AS runs"))
    assert runs_df.columns == [*docs.columns, "runs", "collapsed"]
    assert sorted(runs_df.select("doc_id", "runs", "collapsed").collect()) == [
        (1, [(1, 9, 2)], " Go\n\nla di  end \n"),
        (2, [], ""),
        (3, [(1, 200_000, 1), (200_002, 200_000, 1)], "x no y no "),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *make_edge_case_rows(),
            (50, "a b " * 6 + "c " * 6),
            (51, f"{generate_text(900, 1)} " * 5),
        ],
    ],
)
def test_summarize_runs_handles_edge_cases_and_ties(spark, rows):
    summary_df = summarize_runs(
        find_runs(with_clashing_columns(documents(spark, rows)))
    )
    assert sort_rows(summary_df.collect()) == sort_rows(
        (doc_id, *compute_expected_summary(split_words(text))) for doc_id, text in rows
    )
