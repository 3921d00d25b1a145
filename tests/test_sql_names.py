"""Tests for querying lake tables and views through the Spark SQL catalog."""

import uuid
from datetime import timedelta
from pathlib import Path

import pytest

from tallydock.lake import sql_catalog
from tallydock.lake.compaction import compact_runs
from tallydock.lake.store import Lake
from tallydock.lake.views import load_view_definitions
from tallydock.plans.feed_views import define_feed_views
from tallydock.plans.flat_loads import ingest_delimited_feeds
from tallydock.plans.maintenance import apply_purge
from tallydock.plans.registration import register_feeds
from tallydock.plans.sql_access import attach_lake, define_sql_names, profile_sql_names
from tests.helpers import (
    DAY,
    assert_same_rows,
    frame,
    make_payment_tables,
    collect_rows,
)

NEXT_DAY = DAY + timedelta(1)
SPECIAL_CHAR_SITE = "a b/c=d+%:é'"


@pytest.fixture
def database():
    return f"lake_{uuid.uuid4().hex}"


def create_reader(lake):
    session = lake.spark.newSession()
    attach_lake(session, {}, Lake(session, lake.root.path))
    return session


def amounts(session, relation):
    return sorted(
        str(amount)
        for (amount,) in collect_rows(session.sql(f"SELECT amount FROM {relation}"))
    )


def test_catalog_reflects_loads_compactions_and_purges_across_sessions(
    spark, lake, database, monkeypatch
):
    monkeypatch.setattr(sql_catalog, "PARTITIONS_PER_STATEMENT", 2)
    files = {
        1: ("SG", DAY, [1]),
        2: ("SG", DAY, [2, 2]),
        3: ("SG", DAY, ["x"]),
        4: ("ID", NEXT_DAY, [4]),
    }
    tables = make_payment_tables(spark, {**files, 5: (SPECIAL_CHAR_SITE, DAY, [5])})
    define_sql_names(spark, tables, lake, database=database)
    session = create_reader(lake)
    assert amounts(session, "pay_masked_gd") == []

    ingest_delimited_feeds(spark, tables, lake=lake)
    assert amounts(session, "pay_staging") == [*"12245x"] and amounts(
        session, "pay_rejects"
    ) == ["x"]
    for _ in ("as loaded", "compacted"):
        assert amounts(session, "pay") == [*"12245"] and amounts(
            session, "pay_masked_gd"
        ) == [*"225"]
        compact_runs(lake, lake.table("pay"))
    for relation in ("pay", "pay_staging", "pay_sensitive_id", "pay_masked_id"):
        payers_df = session.table(relation).select("Payer_Name")
        expected_name = None if "masked" in relation else "Ann"
        assert (
            set(collect_rows(payers_df)),
            payers_df.schema[0].metadata["comment"],
        ) == ({(expected_name,)}, "Who's paying")

    # Corrupt the files of one site and date so that any query that opens them fails.
    for path in Path(lake.root.path).glob("tables/*/**/site_id=ID/**/part-*"):
        path.write_bytes(b"made up")
    for condition in (f"biz_dt = '{DAY}' AND amount < 5", "site_id = 'SG'"):
        assert amounts(session, f"pay_masked WHERE {condition}") == [*"22"]
    assert amounts(session, "pay_staging WHERE site_id = 'SG'") == [*"122x"]

    apply_purge(
        lake,
        lake.table("pay"),
        frame(spark, "site_id string", [("ID",), (SPECIAL_CHAR_SITE,)]),
    )
    profile_df = profile_sql_names(spark, tables, lake).select(
        "relation", "row_count", "run_count", "filled", "total"
    )
    assert_same_rows(
        profile_df, [("typed", 3, 1, 6, 5), ("gd", 2, 1, 2, 4), ("so", 2, 1, 2, 4)]
    )


def test_reattaching_syncs_external_overwrites_and_rollbacks(
    spark, lake, database, monkeypatch
):
    initial_files = {1: ("SG", DAY, [1]), 2: ("MY", DAY, [2])}
    ingest_delimited_feeds(
        spark,
        tables := make_payment_tables(spark, initial_files, load_type="FLL"),
        lake=lake,
    )
    define_sql_names(spark, tables, lake, database=database)
    session = create_reader(lake)
    with monkeypatch.context() as external_app_patch:
        external_app_patch.setattr(sql_catalog.SqlCatalog, "follow", lambda *_: None)
        resent_tables = make_payment_tables(
            spark, {3: ("SG", DAY, [3]), 4: ("MY", DAY, ["x"])}, load_type="FLL"
        )
        ingest_delimited_feeds(spark, resent_tables, lake=lake)
    assert amounts(session, "pay_masked") == [*"12"]
    create_reader(lake)
    assert amounts(session, "pay_masked") == ["3"]

    other_lake = Lake(spark)
    define_sql_names(spark, tables, other_lake, database=database)
    with pytest.raises(ValueError, match="does not belong"):
        create_reader(other_lake)


def test_lake_and_sql_views_remain_readable_after_field_removal(spark, lake, database):
    ingest_delimited_feeds(
        spark, tables := make_payment_tables(spark, {1: ("SG", DAY, [1])}), lake=lake
    )
    define_sql_names(spark, tables, lake, database=database)
    define_feed_views(spark, tables, lake)
    assert amounts(session := create_reader(lake), "pay_masked_gd") == ["1"]
    register_feeds(
        spark,
        tables,
        lake,
        {"feed_fields": tables["feed_fields"].where("fld_nm != 'Payer Name'")},
    )
    for view_df in (
        load_view_definitions(lake)["pay_masked"].read(lake),
        session.table("pay_masked_gd"),
    ):
        assert view_df.columns[0] == "amount" and view_df.isEmpty()
