"""Tests for feed registration: validation, catalog updates and the audit log."""

import pytest
from pyspark.sql import functions as F

from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.operators.changes import before_images
from tallydock.plans.registration import (
    register_feeds,
    report_catalog_audit,
    submit_feeds,
)
from tests.helpers import assert_same_rows, frame, make_payment_tables, collect_rows

_CHANGE_LOG_COLUMNS = (
    "registration",
    "field_id",
    "action",
    "changed_columns",
    "old_sites",
    "old_fld_desc",
)


def test_snapshot_comparison_is_null_safe(spark):
    schema = "id int, text string, list array<string>"
    old_df = frame(
        spark,
        schema,
        [(1, None, [None]), (2, None, None), (3, "a", ["a"]), (4, "gone", [])],
    )
    new_df = frame(
        spark,
        schema,
        [(1, None, [None]), (2, "", []), (3, None, ["a"]), (5, "new", [])],
    )
    expected = [
        (2, None, None, "update", ["list", "text"]),
        (3, "a", ["a"], "update", ["text"]),
        (4, "gone", [], "delete", []),
    ]
    assert_same_rows(before_images(old_df, new_df, "id"), expected)


def test_registration_updates_catalog_and_audit_log_atomically(
    spark, lake, monkeypatch
):
    tables = make_payment_tables(spark, {})
    new_description = F.expr("if(field_id = 1, 'How much', fld_desc)")
    updated_tables = {
        "feeds": tables["feeds"].withColumn("sites", F.lit(["KR"])).drop("routes"),
        "feed_fields": tables["feed_fields"]
        .where("field_id > 0")
        .withColumn("fld_desc", new_description),
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lake, "publish", lambda *_: 1 / 0)
        register_feeds(spark, tables, lake, updated_tables)
    assert collect_rows(in_force(tables, lake)["feeds"], "sites") == [(None,)]
    assert report_catalog_audit(spark, tables, lake).isEmpty()

    for definitions in (updated_tables, updated_tables, tables):
        register_feeds(spark, tables, lake, definitions)
    expected = [
        (1, None, "update", ["sites"], None, None),
        (1, 0, "delete", [], None, "Who's paying"),
        (1, 1, "update", ["fld_desc"], None, None),
        (3, None, "update", ["sites"], ["KR"], None),
        (3, 1, "update", ["fld_desc"], None, "How much"),
    ]
    assert_same_rows(
        report_catalog_audit(spark, tables, lake).select(*_CHANGE_LOG_COLUMNS), expected
    )


def test_submitted_feeds_are_validated_independently(spark, lake):
    tables = make_payment_tables(spark, {})
    submissions = [
        ("good", 10, "opened", "D", 8, "YYYYMMDD"),
        ("faulty", 11, " ", "D", 0, "Q/CCYY"),
        ("thief", 0, "name", "A", 1, None),
        ("twice", 12, "name", "A", 1, None),
        ("twice", 13, "other", "A", 1, None),
        ("clash", 14, "site id", "A", 1, None),
    ]
    columns = ("feed_id", "field_id", "fld_nm", "data_type", "fld_len", "fld_format")
    feed_defaults = {"feed_state": "active", "load_type": "HST"}
    field_defaults = {"rcrd_typ": "FI", "fld_num": 1}
    definitions = {
        "feeds": frame(
            spark,
            "feeds",
            [
                {**feed_defaults, "feed_id": name, "tbl_nm": name}
                for name, *_ in submissions
            ],
        ),
        "feed_fields": frame(
            spark,
            "feed_fields",
            [dict(zip(columns, row), **field_defaults) for row in submissions],
        ),
    }
    expected = [
        ("good", True, []),
        ("faulty", False, ["bad_format", "bad_length", "empty_name"]),
        ("thief", False, ["foreign_field_id"]),
        ("twice", False, ["repeated_id"]),
        ("clash", False, ["clash: column names collide: site_id"]),
    ]
    assert_same_rows(submit_feeds(spark, tables, lake, definitions), expected)
    assert_same_rows(
        in_force(tables, lake)["feed_fields"].groupBy("feed_id").count(),
        [("pay", 6), ("good", 1)],
    )
