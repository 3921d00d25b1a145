"""Integration tests for jobs that run in sequence on a shared lake, each reading the state left by earlier jobs."""

from datetime import timedelta

import pytest

from tallydock.catalog import DefinitionError
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.lake.views import load_view_definitions
from tallydock.plans import calendars, reports
from tallydock.plans.daily_cycle import load_due_files
from tallydock.plans.feed_views import define_feed_views, profile_feed_views
from tallydock.plans.flat_loads import ingest_delimited_feeds
from tallydock.plans.lake_purge import apply_lake_purge, plan_lake_purge
from tallydock.plans.registration import register_feeds
from tests.helpers import (
    DAY,
    LandedFile,
    assert_same_rows,
    frame,
    make_payment_tables,
    collect_rows,
)

DAYS = [DAY + timedelta(offset) for offset in range(3)]


def make_feed_fields(spark, amount_precision, date_format):
    field_specs = [
        ("FI", "Holder Name", "A", 9, None),
        ("FI", "amount", "N", amount_precision, None),
        ("FI", "opened", "D", 8, date_format),
        ("HR", "Record Type", "A", 1, None),
        ("FR", "Record count", "N", 3, None),
    ]
    columns = (
        "field_id",
        "fld_num",
        "feed_id",
        "rcrd_typ",
        "fld_nm",
        "data_type",
        "fld_len",
        "fld_format",
    )
    return frame(
        spark,
        "feed_fields",
        [dict(zip(columns, (n, n, "f", *spec))) for n, spec in enumerate(field_specs)],
    )


@pytest.fixture
def tables(spark):
    """Return input tables with one file per day for three days. Amounts overflow the declared precision from day two."""
    files = [
        LandedFile(n, "f", ["H", f"Ann|{amount}|20240101", "1"])
        for n, amount in enumerate((99, 100, 101))
    ]
    feed = {
        "feed_id": "f",
        "src_sys_cd": "S",
        "feed_state": "active",
        "freq_cd": "D",
        "layout": "DEL",
    }
    return {
        "feeds": frame(
            spark,
            "feeds",
            [{**feed, "ctrl_info": "HT", "load_type": "FLL", "tbl_nm": "t"}],
        ),
        "feed_fields": make_feed_fields(spark, 2, "yyyyMMdd"),
        "landed_files": frame(
            spark,
            "landed_files",
            [(*file.row()[:3], day, *file.row()[4:]) for file, day in zip(files, DAYS)],
        ),
        "landed_lines": frame(
            spark, "landed_lines", [line for file in files for line in file.lines()]
        ),
        "business_calendar": frame(
            spark,
            "business_calendar",
            [("S", "SG", "D", None, DAY, DAYS[1], "Y", DAYS[1:2])],
        ),
        "field_policies": frame(
            spark, "field_policies", [(1, "S", "T", "holder name", "sensitive")]
        ),
        "retention_policies": frame(
            spark,
            "retention_policies",
            [(1, "f", "S", "SG", "curated", "G", 1, "TXN", None, "t", "Y")],
        ),
    }


def test_daily_cycle_with_schema_widening_reports_views_and_purge(spark, tables, lake):
    def run_daily_load():
        return collect_rows(
            load_due_files(spark, tables, lake=lake),
            "due_dt",
            "succeeded",
            "waiting",
            "table_rows",
        )

    define_feed_views(spark, tables, lake)
    assert load_view_definitions(lake)["t_masked"].read(lake).isEmpty()
    assert run_daily_load() == [(DAYS[0], 1, 2, 1)]
    calendars.roll_daily_calendar(spark, tables, lake)
    assert run_daily_load() == [(DAYS[1], 1, 2, 1)], "the second day is a holiday"

    with pytest.raises(DefinitionError, match="unknown date format"):
        register_feeds(
            spark, tables, lake, {"feed_fields": make_feed_fields(spark, 3, "Q/CCYY")}
        )
    registration_df = register_feeds(
        spark, tables, lake, {"feed_fields": make_feed_fields(spark, 3, "YYYYMMDD")}
    )
    backup_names = dict(collect_rows(registration_df, "tbl_nm", "set_aside_as"))
    calendars.roll_daily_calendar(spark, tables, lake)
    assert run_daily_load() == [(DAYS[2], 3, 0, 2)]
    backup_df = lake.table(backup_names["t"]).read()
    assert (
        collect_rows(backup_df, "amount") == [(99,)]
        and dict(backup_df.dtypes)["amount"] == "decimal(2,0)"
    )
    assert (
        lake.table(backup_names["load.staging"]).read().count() == 1
        and lake.table("t").retired_files().isEmpty()
    )

    assert_same_rows(
        reports.report_daily_status(spark, in_force(tables, lake)),
        [(day, 1, 1, 0, 0) for day in DAYS],
    )
    reopened_lake = Lake(spark.newSession(), lake.root.path)
    masked_view = load_view_definitions(reopened_lake)["t_masked"]
    assert_same_rows(
        masked_view.read(reopened_lake).select("Holder_Name", "amount"),
        [(None, 100), (None, 101)],
    )
    profile_df = profile_feed_views(spark, tables, lake).where("fld_nm = 'Holder Name'")
    assert_same_rows(
        profile_df.select("view_kind", "row_count", "filled"),
        [("masked", 2, 0), ("sensitive", 2, 2)],
    )

    assert collect_rows(
        plan_lake_purge(spark, tables, lake).where("NOT kept"), "tier", "biz_dt"
    ) == [("curated", DAYS[1])]
    assert apply_lake_purge(spark, tables, lake, site_id="MY").isEmpty()
    purged_df = apply_lake_purge(spark, tables, lake).where("rows_after < rows_before")
    assert collect_rows(purged_df, "tier", "biz_dt") == [("curated", DAYS[1])]
    assert collect_rows(masked_view.read(reopened_lake), "amount") == [(101,)]


def test_purge_plans_created_separately_for_two_sites_are_both_applied(spark, lake):
    sites = ("SG", "MY")
    tables = make_payment_tables(
        spark, dict(enumerate((site, day, [1]) for site in sites for day in DAYS[:2]))
    )
    policies = [
        (n, "pay", "S", site, "curated", "G", 1, "TXN", None, "pay", "Y")
        for n, site in enumerate(sites)
    ]
    tables["retention_policies"] = frame(spark, "retention_policies", policies)
    ingest_delimited_feeds(spark, tables, lake=lake)
    for site in sites:
        plan_lake_purge(spark, tables, lake, site_id=site)
    for site, expected_site in (("SG", "SG"), (None, "MY")):
        purged_df = apply_lake_purge(spark, tables, lake, site_id=site).where(
            "rows_after < rows_before"
        )
        assert collect_rows(purged_df, "site_id", "biz_dt") == [(expected_site, DAY)]
