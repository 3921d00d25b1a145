"""Detect and collapse periodic runs of words (tandem repeats), as seen in degenerate generated text.

Each suffix starts as a singleton set. Suffixes adjacent in the suffix array are merged in decreasing order of longest
common prefix (LCP), as in Kruskal's algorithm. Each set keeps its positions sorted. Two positions that become adjacent,
at most the LCP length apart, are one minimal period apart in a run. If their preceding words differ, the run starts
there, so each run is found once. Texts are processed independently, with no shuffle.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm import arrays
from tallydock.llm.tasks import make_text_udf
from tallydock.llm.word_suffixes import common_prefixes, sort_suffixes

# A sorted set is stored as a list of sorted blocks of at most this many positions, so an insert shifts few elements.
BLOCK_POSITIONS = 1024

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
)

_Positions = list[list[int]]


def find_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Add the ``runs`` found in the ``text`` column, sorted by start and then period, and the ``collapsed`` text.

    Words are delimited by ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a minimal
    ``period``, and a ``length`` of at least ``min_length`` words and ``min_repeats`` periods. Runs are maximal and may
    overlap or nest. Collapsing removes every word that falls after the first period of a run containing it, along
    with the preceding whitespace.

    Null text is treated as empty and has no runs. Very long texts are searched in full, using 30 to 100 bytes of memory
    per input byte, with repetitive text at the high end. Rows, including duplicates, are processed independently, and
    empty input gives empty output. Other columns pass through; existing ``runs`` and ``collapsed`` are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    result = make_text_udf(
        docs.sparkSession,
        lambda texts: _find_and_collapse_runs(texts, min_length, min_repeats),
        _RESULT_SCHEMA,
    )("text")
    return docs.withColumns({name: result[name] for name in ("runs", "collapsed")})


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, the most repetitive run and two digests for each ``doc_id`` from :func:`find_runs`.

    Ties on exponent (length / period) go to the first run, and the run's fields are null if there are no runs. One
    digest covers a ``start,length,period`` line per run; the other covers the remaining words joined by single spaces.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    top_run = F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *(run[name] for name in _RUN_FIELDS)),
    )
    normalized_text = F.trim(F.regexp_replace("collapsed", r"\s{2,}|[\x09-\x0D]", " "))
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(top_run[name].alias(name) for name in _RUN_FIELDS),
        F.call_function("div", 1000 * top_run["length"], top_run["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _find_and_collapse_runs(
    texts: pa.Array, min_length: int, min_repeats: int
) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends, word_offsets = arrays.find_byte_class_runs(in_word, offsets)
    words = arrays.binary_array(
        data[in_word], arrays.lengths_to_offsets(word_ends - word_starts)
    ).dictionary_encode()

    # Give each text a disjoint alphabet and an end sentinel, so one suffix array holds each text's array contiguously.
    symbol_offsets = word_offsets + np.arange(len(word_offsets))
    symbols = arrays.parent_indices(symbol_offsets) * (len(words.dictionary) + 1)
    symbols[arrays.ranges(symbol_offsets[:-1], np.diff(word_offsets))] += (
        words.indices.to_numpy() + 1
    )

    runs = np.array(
        list(_iter_runs(symbols, min_length, min_repeats)), np.int64
    ).reshape(-1, 3)
    starts, lengths, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    run_offsets = np.searchsorted(starts, symbol_offsets)
    rows = arrays.parent_indices(run_offsets)
    run_structs = pa.StructArray.from_arrays(
        [starts - symbol_offsets[rows], lengths, periods], _RUN_FIELDS
    )

    new_data, new_offsets = _remove_byte_ranges(
        data,
        offsets,
        word_ends[starts - rows + periods - 1],
        word_ends[starts - rows + lengths - 1],
    )
    collapsed = arrays.binary_array(new_data, new_offsets).view(pa.string())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(run_offsets, run_structs), collapsed],
        ["runs", "collapsed"],
    )


def _iter_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of each run.

    Each set is an interval of the suffix array and is only merged at its endpoints, so the union-find structure is
    just a pointer from each endpoint to the other.
    """
    suffix_array = sort_suffixes(symbols)
    lcp = common_prefixes(symbols, suffix_array)
    # The suffixes at a run's first and second periods have an LCP of the run length minus one period.
    edges = np.flatnonzero(
        lcp >= max(min_length * (min_repeats - 1) / min_repeats, min_repeats - 1)
    )
    edges = edges[np.argsort(-lcp[edges])]

    other_end = {}
    position_sets = {}
    columns = (edges, lcp[edges], suffix_array[edges - 1], suffix_array[edges])
    for edge, lcp_length, left, right in zip(*map(memoryview, columns)):
        low = other_end.pop(edge - 1, edge - 1)
        high = other_end.pop(edge, edge)
        large = position_sets.pop(low, None) or [[left]]
        small = position_sets.pop(edge, None) or [[right]]
        if high - edge >= edge - low:
            large, small = small, large
        other_end[low], other_end[high], position_sets[low] = high, low, large
        for start, next_start in _merge_position_sets(large, small):
            period = next_start - start
            if (
                lcp_length + period >= max(min_length, min_repeats * period)
                and symbols[start - 1] != symbols[next_start - 1]
            ):
                yield start, lcp_length + period, period


def _merge_position_sets(large: _Positions, small: _Positions) -> list[tuple[int, int]]:
    """Merge ``small`` into ``large`` in place, and return the newly adjacent pairs with one position from each set."""
    adjacent_pairs, previous = [], None
    for position in chain.from_iterable(small):
        block_index = (
            bisect(large, position, lo=1, key=itemgetter(0)) - 1
            if len(large) > 1
            else 0
        )
        block = large[block_index]
        insert_index = bisect(block, position)
        if insert_index and block[insert_index - 1] != previous:
            adjacent_pairs.append((block[insert_index - 1], position))
        elif adjacent_pairs and adjacent_pairs[-1][0] == previous:
            adjacent_pairs.pop()
        if insert_index < len(block):
            adjacent_pairs.append((position, block[insert_index]))
        elif block_index + 1 < len(large):
            adjacent_pairs.append((position, large[block_index + 1][0]))
        block.insert(insert_index, previous := position)
        if len(block) > BLOCK_POSITIONS:
            large[block_index : block_index + 1] = (
                block[: len(block) // 2],
                block[len(block) // 2 :],
            )
    return adjacent_pairs


def _remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Remove possibly overlapping byte ranges from the texts, and return the remaining bytes and updated offsets."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    keep_mask = np.ones(len(data), bool)
    keep_mask[arrays.ranges(starts, ends - starts)] = False
    return (
        data[keep_mask],
        offsets
        - arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(ends, offsets, "right")
        ],
    )
