"""Tests for numbers, dates, flags and names: edge cases, and malformed inputs checked against the reference model."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallydock.catalog import Feed, Field
from tallydock.functions.dates import DateRule, format_seconds
from tallydock.functions.format_names import NAMED_FORMATS, with_date_patterns
from tallydock.functions.numbers import (
    NumberRule,
    truncate_to_cents_sql,
    round_half_up_sql,
)
from tallydock.functions.text import column_name, parse_flag, replace_unsupported, trim
from tallydock.lake import feed_tables
from tallydock.operators import standardize
from tests.helpers import assert_same_rows, frame, get_query_plan, collect_rows
from tests.model import values

FORMATS = (
    *(
        "yyyyMMdd",
        "yyyyMMddHHmmss",
        "yyyy-MM-dd HH:mm:ss",
        "HHmmss",
        "ddMMyy",
        "MMM yyyy",
        "yyyy",
        "yyyyDDD",
    ),
    *(
        "DDDyyyy",
        "00yyyyMMdd",
        "00HHmmss",
        "dd-MMM-yyyy",
        "dd-MMM-yy",
        "HHmmssSS",
        "MM/dd/yy",
        "hh:mm:ss a",
    ),
    *("yyyy-MM-dd-HH.mm.ss.SSSSSS", "dd/MM/yyyy hh:mm:ss a", "dd/MM/yyyy HH:mm"),
)
NUMBER_FIELDS = [(5, 2), (3, 0), (4, 4), (20, 18), (45, 12)]

_EDGES = {
    "yyyy": ["0000", "0001", "1582", "1900", "2000", "2023", "2024", "9999"],
    "yy": ["00", "49", "50", "99"],
    "MMM": ["Feb", "feb", "APR", "dEc", "Foo"],
    "MM": ["00", "01", "02", "02", "03", "04", "10", "12", "13"],
    "dd": ["00", "01", "10", "28", "29", "30", "31", "32"],
    "DDD": ["000", "001", "060", "365", "366", "367"],
    "HH": ["00", "02", "23", "24"],
    "hh": ["00", "01", "12", "13"],
    "a": ["AM", "PM", "XM"],
    "mm": ["00", "30", "59", "60"],
    "ss": ["00", "07", "59", "60"],
    "SSSSSS": ["000000", "123456"],
    "SS": ["00", "07", "99"],
}


def generate_date_strings(pattern, count, seed=0):
    """Generate synthetic edge-case date strings for a pattern, some deliberately malformed."""
    rng = random.Random(seed)
    texts = ["", "0", "00", *(re.sub("[A-Za-z]", digit, pattern) for digit in "09")]
    for _ in range(count):
        text = re.sub(
            "|".join(_EDGES), lambda match: rng.choice(_EDGES[match[0]]), pattern
        )
        texts.append(
            rng.choice(
                [text] * 6
                + [
                    text.lstrip("0"),
                    text[1:],
                    text + "1",
                    f" {text}\x01",
                    "+" + text[1:],
                ]
            )
        )
    return texts


def make_single_field_records(spark, texts_by_feed):
    rows = [
        (feed.feed_id, [text])
        for feed, texts in texts_by_feed.items()
        for text in texts
    ]
    numbered_rows = [(0, line_no, *row) for line_no, row in enumerate(rows)]
    return frame(
        spark,
        "file_id bigint, line_no bigint, feed_id string, cells array<string>",
        numbered_rows,
    )


def test_date_parsing_matches_reference_model(spark):
    texts = {
        Feed(f, "t", "DEL", (Field("at", "D", format=f),)): generate_date_strings(
            f, 300
        )
        for f in FORMATS
    }
    records_df = make_single_field_records(spark, texts)
    expected = [
        values.timestamp(values.cleaned(text), feed.feed_id)
        for feed in texts
        for text in texts[feed]
    ]
    parsed = [
        (line_no, None if value is values.INVALID else value)
        for line_no, value in enumerate(expected)
    ]
    assert_same_rows(
        standardize.date_values(records_df, list(texts)).select("line_no", "value"),
        parsed,
    )
    errors = [
        (line_no, ["at"] * (value is values.INVALID))
        for line_no, value in enumerate(expected)
    ]
    assert_same_rows(
        standardize.with_errors(records_df, list(texts)).select("line_no", "errors"),
        errors,
    )


def test_number_parsing_matches_reference_model(spark):
    rng = random.Random(1)
    samples = [
        "",
        "-0",
        "+.5",
        "5.",
        ".",
        "-",
        "12-",
        "1,2",
        "1e3",
        "1 2",
        "999.995",
        "-0.004",
        "١",
        "0" * 60 + "7",
    ]
    samples += [
        "".join(rng.choices("0099951.-", k=rng.choice([1, 3, 6, 20, 39])))
        for _ in range(300)
    ]
    samples += [
        "".join(rng.choices("0123456789", k=rng.randint(1, 40))) for _ in range(100)
    ]
    texts = {
        Feed(
            f"{size}{implied}",
            "t",
            "DEL",
            (Field("n", "S", *size),),
            implied_decimals=implied,
        ): samples
        for size in NUMBER_FIELDS
        for implied in (False, True)
    }
    records_df = make_single_field_records(spark, texts)
    expected = [
        values.number(t, f.fields[0].length, f.fields[0].scale, f.implied_decimals)
        for f in texts
        for t in samples
    ]
    formatted = [
        (line_no, f"{value:f}" if isinstance(value, Decimal) else None)
        for line_no, value in enumerate(expected)
    ]
    assert_same_rows(
        standardize.number_values(records_df, list(texts)).select("line_no", "value"),
        formatted,
    )
    errors = [
        (line_no, ["n"] * (value is values.INVALID))
        for line_no, value in enumerate(expected)
    ]
    assert_same_rows(
        standardize.with_errors(records_df, list(texts)).select("line_no", "errors"),
        errors,
    )


@pytest.mark.parametrize("implied", [False, True])
def test_valid_records_are_cast_without_revalidation(spark, implied):
    numbers = [
        "",
        " ",
        "-0",
        "+.5",
        "5.",
        "12",
        "-0.004",
        "9.995",
        "1e3",
        "12-",
        " 7\x01",
        "9" * 39,
    ]
    texts = {
        Field(f"n{n}", "S", *size): numbers for n, size in enumerate(NUMBER_FIELDS)
    }
    texts |= {
        Field(f"d{n}", "D", format=f): generate_date_strings(f, 60)
        for n, f in enumerate(FORMATS[implied::2])
    }
    feed = Feed("f", "t", "DEL", tuple(texts), implied_decimals=implied)
    cells = [
        [text if field == target else "" for field in texts]
        for target in texts
        for text in [*texts[target], None]
    ]
    key_schema = "site_id string, biz_dt date, proc_instance_id string, file_id bigint"
    schema = f"feed_id string, line_no bigint, cells array<string>, {key_schema}"
    records_df = frame(spark, schema, [("f", *row) for row in enumerate(cells)])
    staged_df = spark.createDataFrame(
        feed_tables.validate_records(records_df, [feed]).toArrow()
    )

    typed_df = feed_tables.typed_rows(staged_df, feed, F.localtimestamp()).select(
        "line_no", *(f.column for f in texts)
    )
    expected = collect_rows(
        standardize.to_typed(staged_df.where("valid"), feed, before=["line_no"])
    )
    assert_same_rows(typed_df, expected)
    assert len(cells) / 4 < len(expected) < len(cells)
    assert r"\A" not in get_query_plan(
        feed_tables.typed_rows(staged_df.repartition(1), feed, F.localtimestamp())
    )


@given(
    st.text("0159.+-", max_size=9), st.sampled_from(NUMBER_FIELDS[:3]), st.booleans()
)
def test_number_matching_fast_path_regex_is_valid(text, size, implied):
    if re.fullmatch(NumberRule(*size, implied).usual_form, text):
        assert isinstance(values.number(text, *size, implied), Decimal)


@pytest.mark.parametrize(
    ("pattern", "usual", "others"),
    [
        (
            "yyyyMMdd",
            ["0", "00000000", "99999999", "20240229"],
            ["20230229", "19000229", "9999999"],
        ),
        ("ddMMyyyy", ["1022023", "29022024"], ["0022023", "1132023", "30022024"]),
        ("HHmmss", ["93000", "999999"], ["96000"]),
        ("DDDyyyy", ["602023", "12023"], ["02023", "3662023"]),
        ("dd/MM/yyyy HH:mm", ["00/00/0000 00:00"], ["0", "1/02/2023 10:00"]),
        ("dd-MMM-yyyy", ["0", "29-Feb-2024"], ["99-999-9999", "29-Feb-2100"]),
    ],
)
def test_fast_path_regex_accepts_placeholders_leap_days_and_missing_leading_zeros(
    pattern, usual, others
):
    assert [
        text
        for text in usual + others
        if re.fullmatch(DateRule(pattern).usual_form, text)
    ] == usual


@pytest.mark.parametrize("pattern", [*FORMATS, "yyMMdd", "ddMMyyyy"])
def test_date_matching_fast_path_regex_is_valid(pattern):
    matches = list(
        filter(
            re.compile(DateRule(pattern).usual_form).fullmatch,
            generate_date_strings(pattern, 3000),
        )
    )
    assert matches and not [
        text for text in matches if values.timestamp(text, pattern) is values.INVALID
    ]


def test_fields_are_cleaned_defaulted_and_cast(spark):
    fields = (
        Field("Net  Amt (%)", "S", 9, 2),
        Field("day", "N", 7, format="yyyyDDD"),
        Field("fee", "P", 6, 3, default="5"),
        Field("note", default="it's ${none}\\"),
    )
    feed = Feed("f", "t", "DEL", fields, implied_decimals=True)
    records_df = frame(
        spark,
        "cells array<string>",
        [(["-0012345", "2018138", " ", "\x01"],), (["x", "0", "12", " a\x7fb "],)],
    )
    typed_df = standardize.to_typed(records_df, feed)
    assert typed_df.dtypes == [
        ("Net_Amt", "decimal(9,2)"),
        ("day", "timestamp_ntz"),
        ("fee", "decimal(6,3)"),
        ("note", "string"),
    ]
    assert collect_rows(typed_df) == [
        (Decimal("-123.45"), datetime(2018, 5, 18), Decimal("0.005"), "it's ${none}\\"),
        (None, None, Decimal("0.012"), "ab"),
    ]


def test_rejects_unknown_date_format():
    with pytest.raises(ValueError, match="unknown date format"):
        DateRule("Q/CCYY")


def test_named_formats_map_to_patterns_unless_passthrough(spark):
    assert all(DateRule(pattern) for pattern in NAMED_FORMATS.values())
    fields_df = frame(
        spark, "fld_format string", [("CCYY-MM-DD",), ("DDMMYY",), ("Q/CCYY",), (None,)]
    )
    assert collect_rows(with_date_patterns(fields_df)) == [
        ("yyyy-MM-dd",),
        (None,),
        ("Q/CCYY",),
        (None,),
    ]
    assert collect_rows(with_date_patterns(fields_df, kept_as_sent=[]))[1] == (
        "ddMMyy",
    )


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    parsed = F.expr(DateRule("yyyyMMddHHmmss").parse_sql("'20240310023000'"))
    assert (
        spark.range(1).select(format_seconds(parsed, "dd-MMM-yyyy")).first()[0]
        == "10-Mar-2024 02:30:00"
    )


def test_totals_are_truncated_or_rounded(spark):
    totals_df = frame(
        spark, "total string, decimals int", [("10.239", 2), ("-10.5", 0)]
    )
    result_df = totals_df.selectExpr(
        truncate_to_cents_sql("total"), round_half_up_sql("total", 3, "decimals")
    )
    assert collect_rows(result_df) == [("10.23", "10.24"), ("-10.5", "-11")]


def test_parses_boolean_flags(spark):
    flags = {
        "Y": True,
        "true": True,
        "1": True,
        "n": False,
        "FALSE": False,
        "0": False,
        "": False,
        " \t": False,
    }
    flags |= {None: False, "yes": None, " Y": None, "Y\n": None}
    df = frame(spark, "flag string", [(flag,) for flag in flags])
    assert dict(collect_rows(df.select("flag", parse_flag(F.col("flag"))))) == flags


def test_unsupported_characters_are_replaced_per_utf16_code_unit(spark):
    df = frame(spark, "text string", [("a\U0001f600b\x1a\u0378\ufffeé云\n",), (None,)])
    assert collect_rows(df.select(replace_unsupported("text", "$"))) == [
        ("a$$b$$$é云\n",),
        (None,),
    ]


def test_trim_removes_only_leading_and_trailing_control_characters(spark):
    df = frame(
        spark, "text string", [("\x00\t a \n b\r\n",), ("\x1f ",), ("\xa0x",), (None,)]
    )
    assert collect_rows(df.select(trim("text"))) == [
        ("a \n b",),
        ("",),
        ("\xa0x",),
        (None,),
    ]


@given(st.text())
def test_column_name_sanitizes_input_and_is_idempotent(name):
    column = column_name(name)
    assert re.fullmatch("([A-Za-z0-9]+(_[A-Za-z0-9]+)*)?", column)
    assert column_name(column) == column
