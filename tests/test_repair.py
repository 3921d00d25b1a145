"""Tests that parallel record repair matches a sequential read of each file."""

import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from tallydock.catalog import Feed, Field
from tallydock.loading.options import LoadOptions
from tallydock.operators.replacements import Replacement
from tallydock.sources.flat_files import (
    repair_landing,
    read_well_formed_records,
    with_cells,
)
from tests.helpers import LandedFile, assert_same_rows, make_landing
from tests.model.landing import cut, expected_size, join_lines, get_record_size

THREE_FIELDS = (Field("a", length=2), Field("b", length=3), Field("c", length=2))
FEEDS = {
    "fixed": Feed("fixed", "t", "FXD", THREE_FIELDS),
    "plain": Feed("plain", "t", "DEL", THREE_FIELDS, delimiter="|"),
    "long": Feed("long", "t", "DEL", THREE_FIELDS, delimiter="|~|"),
    "quoted": Feed("quoted", "t", "DEL", THREE_FIELDS, delimiter="|", quote='"'),
    "single": Feed("single", "t", "DEL", THREE_FIELDS[:1], delimiter="|", quote='"'),
    "parts": Feed(
        "parts",
        "t",
        "DEL",
        THREE_FIELDS,
        delimiter="|",
        quote='"',
        segmented=True,
        control="HT",
    ),
}


def to_model_feed(feed):
    fields = {"data": [SimpleNamespace(fld_len=field.length) for field in feed.fields]}
    return SimpleNamespace(
        layout=feed.layout,
        col_delim=feed.delimiter,
        txt_delim=feed.quote,
        fields=fields,
    )


def generate_random_body(feed, rng):
    """Generate random lines that need repair. Most bodies are constrained to stay well formed, regardless of quoting."""
    model, body = to_model_feed(feed), []
    keep_well_formed = rng.random() < 0.7
    min_lines = rng.randint(0, 25)
    while (
        len(body) < min_lines
        or keep_well_formed
        and body
        and get_last_record_size(model, body) < expected_size(model)
    ):
        line = "".join(
            rng.choices(
                ["x", "é", '"', feed.delimiter, feed.delimiter], k=rng.randint(0, 7)
            )
        )
        if not keep_well_formed or get_last_record_size(
            model, [*body, line]
        ) <= expected_size(model):
            body.append(line)
    return body


def get_last_record_size(model, body):
    return get_record_size(
        model, join_lines(model, [(None, 0, line) for line in body])[-1][3]
    )


def generate_random_loads(rng):
    """Generate a list of files for each load. Segments may be split at any line, even mid-record."""
    loads, file_id = [], 0
    for feed in [*FEEDS.values()] * 40:
        body, gap = generate_random_body(feed, rng), rng.choice([1, 1, 2])
        splits = sorted(rng.randint(0, len(body)) for _ in range(2))
        bodies = (
            [
                ["H", *body[start:end], "T"]
                for start, end in zip([0, *splits], [*splits, None])
            ]
            if feed.segmented
            else [body]
        )
        loads.append(
            [
                LandedFile(
                    file_id + n, feed.feed_id, lines, name=f"d{file_id}_0{n}", gap=gap
                )
                for n, lines in enumerate(bodies)
            ]
        )
        file_id += len(bodies)
    return loads


def test_repair_matches_sequential_read(spark, any_size):
    loads = generate_random_loads(random.Random(any_size))
    expected_shapes = []
    expected_records = []
    for files in loads:
        feed = FEEDS[files[0].feed_id]
        model, body_slice = to_model_feed(feed), (
            slice(1, -1) if feed.segmented else slice(None)
        )
        joined = join_lines(
            model, [line for file in files for line in file.lines()[body_slice]]
        )
        sizes = [
            (line_no, get_record_size(model, text)) for _, line_no, _, text in joined
        ]
        first_malformed = next(
            (entry for entry in sizes if entry[1] != expected_size(model)), None
        )
        expected_shapes.append(
            (
                files[-1].file_id,
                *(
                    (None, *first_malformed)
                    if first_malformed
                    else (len(joined), None, None)
                ),
            )
        )
        if not first_malformed:
            expected_records += [
                (file_id, line_no, count, cut(model, text))
                for file_id, line_no, count, text in joined
            ]

    landing = make_landing(
        spark, FEEDS.values(), [file for files in loads for file in files]
    )
    repair = repair_landing(landing)
    per_load_df = repair.outline.frame.groupBy("load_id", "feed_id").agg(
        F.sum("body_lines").alias("body_lines")
    )
    assert_same_rows(
        repair.with_shape(per_load_df).select(
            "load_id", "records", "first_bad_line", "found_size"
        ),
        expected_shapes,
    )
    assert_same_rows(
        with_cells(repair.records(), landing).select(
            "file_id", "line_no", "line_count", "cells"
        ),
        expected_records,
    )


def test_eof_marker_is_recognized_only_on_last_line(spark):
    feeds = [FEEDS["plain"], Feed("framed", "t", "DEL", THREE_FIELDS, control="HT")]
    files = [
        LandedFile(1, "plain", ["1|a", "b|x", "\x1a|b|c", "\x1a"]),
        LandedFile(2, "framed", ["H", "T", "a|\x00|\xa0", "\x1aT", "\x1a"]),
        LandedFile(3, "framed", ["a|b|c", "\x1a"]),
        LandedFile(4, "plain", ["\x1a"]),
        LandedFile(5, "plain", []),
    ]
    records_df = read_well_formed_records(make_landing(spark, feeds, files)).select(
        "file_id", "line_no", "cells"
    )
    assert_same_rows(
        records_df,
        [
            (1, 1, ["1", "a b", "x"]),
            (1, 3, ["\x1a", "b", "c"]),
            (2, 2, ["T a", " ", " "]),
        ],
    )


def test_replacements_apply_in_order_and_respect_site_scope(spark):
    landing = make_landing(
        spark,
        [FEEDS["plain"]],
        [LandedFile(1, "plain", ["a;b#c"]), LandedFile(2, "plain", ["a;|b#c"], "MY")],
    )
    rules = [Replacement(";", "#", site_id="SG"), Replacement("#", "$|")]
    records_df = read_well_formed_records(
        LoadOptions(replacements=rules).applied_to(landing)
    ).select("cells")
    assert_same_rows(records_df, [(["a$", "b$", "c"],), (["a;", "b$", "c"],)])
