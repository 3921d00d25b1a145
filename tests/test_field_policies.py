"""Tests for auditing stored views against field policies and enforcing those policies."""

import uuid

import pytest

from tallydock.lake.compaction import compact_runs
from tallydock.lake.sql_catalog import SqlCatalog
from tallydock.lake.views import load_view_definitions
from tallydock.plans.feed_views import define_feed_views
from tallydock.plans.field_policies import (
    POLICY_CHANGES,
    audit_view_exposure,
    enforce_field_policies,
)
from tallydock.plans.flat_loads import ingest_delimited_feeds
from tallydock.plans.sql_access import define_sql_names
from tests.helpers import (
    DAY,
    assert_same_rows,
    frame,
    make_payment_tables,
    collect_rows,
)
from tests.test_sql_names import create_reader


def with_field_policies(tables, *policies):
    spark = tables["feeds"].sparkSession
    return tables | {
        "field_policies": frame(
            spark, "field_policies", [(2, "S", "pay", *policy) for policy in policies]
        )
    }


def test_new_field_policy_is_audited_and_enforced_for_all_readers(spark, lake):
    files = {
        1: ("SG", DAY, [1]),
        2: ("SG", DAY, [2, 2, ""]),
        3: ("MY", DAY, [3]),
        4: ("MY", DAY, [""]),
    }
    ingest_delimited_feeds(
        spark, tables := make_payment_tables(spark, files), lake=lake
    )
    compact_runs(lake, lake.table("pay"))
    define_feed_views(spark, tables, lake)
    define_sql_names(spark, tables, lake, database=f"lake_{uuid.uuid4().hex}")
    reader = create_reader(lake)

    updated_tables = with_field_policies(
        tables,
        ("AMOUNT", "sensitive"),
        ("amount", "sensitive"),
        ("payer name", "denied"),
    )
    exposures = [
        ("masked", "amount", "clear", "masked", 2, ["SG"]),
        ("masked_h", "amount", "clear", "masked", 4, ["MY", "SG"]),
        ("masked", "Payer Name", "masked", "hidden", 0, []),
        ("masked_h", "Payer Name", "masked", "hidden", 0, []),
        ("sensitive", "Payer Name", "clear", "hidden", 4, ["MY", "SG"]),
        ("sensitive_h", "Payer Name", "clear", "hidden", 6, ["MY", "SG"]),
    ]
    expected = [
        ("pay", access, *row) for access in ("python", "sql") for row in exposures
    ]
    for job in (audit_view_exposure, enforce_field_policies):
        assert_same_rows(job(spark, updated_tables, lake), expected)
    assert enforce_field_policies(spark, updated_tables, lake).isEmpty()
    assert lake.journal(POLICY_CHANGES).stored().count() == len(expected)
    for view_df in (
        load_view_definitions(lake)["pay_masked"].read(lake, "so"),
        reader.table("pay_masked_so"),
    ):
        assert (
            "Payer_Name" not in view_df.columns
            and collect_rows(view_df, "amount") == [(None,)] * 3
        )


def test_enforcement_refreshes_stale_sql_views_after_failed_attempt(
    spark, lake, monkeypatch
):
    tables = make_payment_tables(spark, {})
    define_sql_names(spark, tables, lake, database=f"lake_{uuid.uuid4().hex}")
    reader = create_reader(lake)
    updated_tables = with_field_policies(tables, ("amount", "suppressed"))
    define_feed_views(spark, updated_tables, lake)
    audit_df = (
        audit_view_exposure(spark, updated_tables, lake)
        .where("view_kind = 'masked'")
        .drop("feed_id", "view_kind")
    )
    unmasked_row = ("sql", "Payer Name", "masked", "clear", 0, [])
    assert_same_rows(
        audit_df, [unmasked_row, ("sql", "amount", "clear", "hidden", 0, [])]
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SqlCatalog, "register", lambda *_: 1 / 0)
        enforce_field_policies(spark, updated_tables, lake)
    assert "amount" in reader.table("pay_sensitive_gd").columns
    enforce_field_policies(spark, updated_tables, lake)
    assert "amount" not in reader.table("pay_sensitive_gd").columns


def test_enforcement_is_noop_without_views(spark, lake):
    assert enforce_field_policies(spark, make_payment_tables(spark, {}), lake).isEmpty()
    assert not load_view_definitions(lake) and not lake.journal(POLICY_CHANGES).exists()
