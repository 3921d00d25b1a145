"""Edge-case tests for table operators and small jobs."""

import random
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallydock.catalog import Feed, Field
from tallydock.columns import SITE_DATE_RUN
from tallydock.lake.runs import RunLog
from tallydock.lake.snapshots import SnapshotPublisher
from tallydock.operators import attachments, retention
from tallydock.operators.joins import join_lookup, stamp
from tallydock.operators.running import with_range_blocks, with_preceding_aggregates
from tallydock.operators.unique_keys import deduplicate_by_key
from tallydock.plans import (
    calendars,
    exports,
    governance,
    maintenance,
    recovery,
    registry,
    web_logs,
)
from tallydock.runtime.scratch import BROADCAST_ROWS, BoundedFrame
from tallydock.sources.landing import Selection
from tests.helpers import DAY, assert_same_rows, frame, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = frame(
        spark,
        "k int, n int",
        [(1, n % 40) for n in range(60)] + [(2, 0), (3, 0), (None, 0)],
    )
    lookup_df = frame(
        spark, "k int, v string", [(1, "hot"), (2, None), (4, "unused"), (None, "null")]
    )
    salted_df = join_lookup(df, BoundedFrame(lookup_df, BROADCAST_ROWS + 1), ["k"], how)
    assert_same_rows(salted_df, collect_rows(df.join(lookup_df, "k", how)))


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.choice([None, *range(99)]))
        for n in range(200)
    ]
    fixed_blocks_df = frame(spark, "k string, n int, v int", rows).withColumn(
        "_block", F.expr("n div 7")
    )
    expected = []
    for key, n, _ in rows:
        preceding_values = [
            v for k, m, v in rows if k == key and m < n and v is not None
        ]
        expected.append((n, sum(preceding_values), max(preceding_values, default=None)))
    for df in (
        fixed_blocks_df,
        with_range_blocks(fixed_blocks_df.drop("_block"), ["k", "n"]),
    ):
        result_df = with_preceding_aggregates(
            df, ["k"], ["n"], sums={"sum": F.col("v")}, maxima={"max": F.col("v")}
        )
        assert_same_rows(result_df.select("n", "sum", "max"), expected)


def test_lookup_with_duplicate_key_is_rejected(spark):
    with pytest.raises(ValueError, match="k 1 more than once"):
        stamp(
            frame(spark, "k int", [(2,)]),
            frame(spark, "k int, v int", [(1, 1), (1, 1), (None, 1), (None, 2)]),
            "k",
        )


def test_deduplicate_by_key_keeps_one_row_per_key(spark, any_size):
    df = frame(
        spark,
        "k int, amount int",
        [(1, None), (1, 5), (1, 5), (1, 5), (2, None), (None, 7), (None, 7)],
    )
    result = deduplicate_by_key(df, ["k"], prefer="amount")
    assert_same_rows(result.taken, [(1, 5), (2, None)])
    assert_same_rows(result.keyless, [(None, 7)] * 2)
    assert_same_rows(result.repeated, [(1, None, 1), (1, 5, 2)])


def test_master_tables_keep_recent_dates_and_month_ends(spark):
    days = [("f", "SG", date(2024, 1, 1) + timedelta(n)) for n in range(131)]
    schema = (
        "feed_id string, site_id string, tbl_type string, retn_val int, roll_val int"
    )
    dates_df = frame(spark, "feed_id string, site_id string, biz_dt date", days)
    plan_df = retention.keep_month_ends(
        dates_df, frame(spark, schema, [("f", "SG", "MR", 2, 5)])
    )
    recent = [(date(2024, 5, day), "recent") for day in range(6, 11)]
    month_ends = [(date(2024, 4, 30), "month_end"), (date(2024, 3, 31), "month_end")]
    assert_same_rows(
        plan_df.where("decision != 'drop'").select("biz_dt", "decision"),
        recent + month_ends,
    )


def test_attachment_rules_at_boundary_values(spark):
    rules = {"M": True, "O": True, "3": True, "2": False, "0.75": True, "0.74": False}
    feed = Feed(
        "f", "t", "DEL", tuple(Field(rule, "F", optionality=rule) for rule in rules)
    )
    links = [
        (1, rule, "a.pdf", found_in)
        for rule in rules
        for found_in in ("archive", "missing", "missing", "missing")
    ]
    schema = "file_id bigint, fld_nm string, reference string, found_in string"
    result_df = attachments.check_attachments(
        frame(spark, schema, links), spark.range(1, 3).toDF("file_id"), feed
    )
    expected = [(1, rule, passed) for rule, passed in rules.items()] + [
        (2, rule, rule != "M") for rule in rules
    ]
    assert_same_rows(result_df.select("file_id", "fld_nm", "passed"), expected)


def test_snapshot_publisher_applies_each_empty_date_policy(spark, lake):
    feed = Feed("f", "f", "DEL", (Field("note", "O"),))
    loaded_date = date(2024, 1, 1)
    requested_date = date(2024, 1, 5)
    source_df = frame(
        spark,
        "note string, site_id string, biz_dt date, proc_instance_id string",
        [("a\x1a", "SG", loaded_date, "1")],
    )
    run = {
        "proc_instance_id": "1",
        "feed_id": "f",
        "site_id": "SG",
        "biz_dt": loaded_date,
        "status": "S",
    }
    run_log_df = frame(spark, "run_log", [run])
    requests_df = frame(
        spark, "site_id string, requested_dt date", [("SG", requested_date)]
    )

    replace_calls = []
    database = SimpleNamespace(
        replace=lambda table, rows: replace_calls.append((table, rows.count()))
    )

    def publish(policy):
        target_df = SnapshotPublisher(lake, feed, policy, database).publish(
            source_df, run_log_df, requests_df
        )
        return collect_rows(target_df, "note", "biz_dt")

    assert (
        publish("PREVIOUS")
        == publish("SKIP")
        == publish("FAIL")
        == [("a ", requested_date)]
    )
    assert publish("NORMAL") == []
    assert replace_calls == [("f_SG", 1), ("f_SG", 0)]
    assert_same_rows(
        RunLog(lake).runs().select("status", "last_stage"),
        [("S", 334)] * 3 + [("F", 334)],
    )


def test_views_apply_field_policies(spark):
    policies = [
        ("SRC", "T", "Name", "sensitive"),
        ("SRC", "t", "pin", "sensitive"),
        ("SRC", "t", "PIN", "denied"),
    ]
    policies += [("OTHER", "t", "n", "denied"), ("SRC", "t", "n ", "denied")]
    policies += [
        ("SRC", "t", "national id", "sensitive"),
        ("SRC", "t", "Auth-Code", "denied"),
    ]
    schema = (
        "name int, pin int, n int, site_id string, biz_dt date, proc_instance_id string"
    )
    df = frame(
        spark,
        schema,
        [
            (7, 8, 1, "MY", DAY, "1"),
            (7, 8, 2, "MY", DAY, "2"),
            (7, 8, 3, "ID", DAY, "1"),
        ],
    )
    fields = [
        {"feed_id": "f", "fld_nm": name} for name in ("n", "National ID", "Auth-Code")
    ]
    tables = {
        "feeds": frame(spark, "feeds", [{"feed_id": "f", "tbl_nm": "t"}]),
        "feed_fields": frame(spark, "feed_fields", fields),
        "field_policies": frame(
            spark, "field_policies", [(1, *policy) for policy in policies]
        ),
        "t": df.selectExpr("*", "5 AS National_ID", "6 AS Auth_Code"),
    }
    governance.publish_masked_views(spark, tables, "t", "SRC")
    governance.publish_sensitive_views(spark, tables, "t", "SRC")
    assert spark.table("t_masked_gd").dtypes[:2] == [("name", "string"), ("n", "int")]
    assert collect_rows(spark.table("t_masked_gd"), "name", "n", "National_ID") == [
        (None, 2, None)
    ]
    assert collect_rows(spark.table("t_sensitive_my"), "name", "n", "National_ID") == [
        (7, 2, 5)
    ]
    assert all(
        "Auth_Code" not in spark.table(f"t_{kind}_my").columns
        for kind in ("masked", "sensitive", "history")
    )
    assert (
        spark.table("t_history_my").count() == 2
        and "pin" not in spark.table("t_history_my").columns
    )
    assert spark.table("t_history_so").isEmpty()


def test_calendar_jobs_resume_from_stored_calendar(spark, lake):
    jan_1, jan_2, jan_3, jan_4 = (date(2024, 1, day) for day in range(1, 5))
    rows = [
        ("S", site, "D", None, jan_1, jan_2, "Y", [jan_3, None])
        for site in ("SG", "MY")
    ]
    feed = {
        "feed_id": "f",
        "src_sys_cd": "S",
        "feed_state": "inactive",
        "freq_cd": "M",
        "sites": ["SG", None, "SG"],
    }
    tables = {
        "business_calendar": frame(spark, "business_calendar", rows),
        "feeds": frame(spark, "feeds", [feed]),
    }
    assert (
        calendars.seed_calendar(spark, tables, lake, today=jan_2)
        .where("inserted")
        .count()
        == 1
    )
    assert calendars.seed_calendar(spark, tables, lake).where("inserted").isEmpty()
    calendars.advance_business_dates(spark, tables, lake, site_id="SG", frequency="D")
    rolled_df = calendars.roll_daily_calendar(spark, tables, lake).where(
        "freq_cd = 'D'"
    )
    assert_same_rows(
        rolled_df,
        [
            ("S", "SG", "D", jan_2, jan_3, jan_4, "N"),
            ("S", "MY", "D", jan_1, jan_2, jan_3, "Y"),
        ],
    )


def test_applying_and_auditing_catalog_changes_is_idempotent(spark, lake):
    fields = [
        {"field_id": n, "feed_id": "f", "rcrd_typ": "FI", "fld_nm": f"old{n}"}
        for n in (1, 2, 3)
    ]
    events = [
        (9, "delete", 1, 1),
        (1, "put", 1, 2),
        (1, "put", 1, 2),
        (2, "put", 2, 1),
        (3, "delete", 3, 1),
        (4, "delete", 4, 1),
    ]
    changes = [
        (change_id, op, field_id, datetime(2024, 1, day), None, "f", "new", "A", 1, 0)
        for change_id, op, field_id, day in events
    ]
    tables = {
        "feed_fields": frame(spark, "feed_fields", fields),
        "field_changes": frame(spark, "field_changes", changes),
    }
    for _ in range(2):
        merged_df = registry.apply_catalog_changes(spark, tables, lake).select(
            "field_id", "rcrd_typ", "fld_nm", "last_change_id"
        )
        assert_same_rows(merged_df, [(1, None, "new", 1), (2, "FI", "new", 2)])
        audit_df = registry.audit_before_images(spark, tables, lake).select(
            "change_id", "action", "old_fld_nm"
        )
        assert_same_rows(
            audit_df,
            [(9, "delete", "old1"), (2, "update", "old2"), (3, "delete", "old3")],
        )


def test_registration_rejects_only_feed_with_column_name_collision(spark, lake):
    feeds = [
        {"feed_id": name, "feed_state": "active", "tbl_nm": name}
        for name in ("good", "bad")
    ]
    defaults = {"rcrd_typ": "FI", "data_type": "A", "fld_len": 1}
    names = enumerate([("good", "_Net  Amt (%)"), ("bad", "a b"), ("bad", "A-B")])
    fields = [
        {**defaults, "field_id": n, "fld_num": n, "feed_id": feed, "fld_nm": name}
        for n, (feed, name) in names
    ]
    tables = {
        "feeds": frame(spark, "feeds", feeds),
        "feed_fields": frame(spark, "feed_fields", fields),
    }
    columns_df = registry.derive_table_schemas(spark, tables, lake)
    assert collect_rows(columns_df, "feed_id", "column_name") == [("good", "Net_Amt")]
    registered_df = (
        lake.journal("table_schemas")
        .stored()
        .selectExpr("feed_id", "refusal", "typed IS NOT NULL")
    )
    assert_same_rows(
        registered_df,
        [("good", None, True), ("bad", "bad: column names collide: a_b", False)],
    )


def test_dependents_resolves_transitive_and_cyclic_dependencies(spark):
    cyclic_feeds = [
        {
            "feed_id": str(n),
            "tbl_nm": f"t{n}",
            "source_tbls": [f"T{(n - 1) % 7}", "unknown", None],
        }
        for n in range(7)
    ]
    expected = [
        (str(a), str(b), (b - a) % 7) for a in range(7) for b in range(7) if a != b
    ]
    assert_same_rows(recovery.dependents(frame(spark, "feeds", cyclic_feeds)), expected)


def test_empty_extract_is_written_for_selected_site_and_date(spark, lake):
    tables = {
        "ledger_postings": frame(
            spark, "ledger_postings", [{"site_id": "SG", "biz_dt": DAY}]
        )
    }
    assert exports.export_delimited_extract(
        spark, tables, Selection(site_id="SG", biz_dt=DAY), lake
    ).isEmpty()
    assert collect_rows(lake.table("ledger_postings.control").read(), "value") == [
        ("20240310|SG|0|0.000",)
    ]


def test_any_lake_table_can_be_compacted_and_purged(spark, lake, any_size):
    rows = [(1, "SG", DAY, "1"), (1, "SG", DAY, "2"), (2, "MY", DAY, "1")]
    schema = "n int, site_id string, biz_dt date, proc_instance_id string"
    source = lake.store("source", frame(spark, schema, rows), SITE_DATE_RUN)
    target = lake.table("target")
    maintenance.compact_runs(lake, source, target, drop_sources=False)
    assert_same_rows(source.read(), rows)
    assert_same_rows(target.read(), [(1, "SG", DAY, "2.c")] * 2)

    compacted_df = maintenance.compact_run_partitions(spark, {}, lake, "source")
    assert_same_rows(
        compacted_df, [("SG", DAY, 1, 2, "2.c")] * 2 + [("MY", DAY, 2, 1, "1")]
    )
    policies_df = frame(
        spark,
        "retention_policies",
        [(1, "f", None, "SG", "curated", "G", 0, "TXN", None, None, "Y")],
    )
    purged_df = maintenance.purge_curated_table(
        spark, {"retention_policies": policies_df}, lake, "source", "f"
    )
    assert_same_rows(purged_df, [("SG", DAY, False, 2, 0), ("MY", DAY, True, 1, 1)])


def test_hourly_ingestion_requires_hour(spark):
    with pytest.raises(ValueError, match="hour"):
        web_logs.ingest_hourly_web_logs(spark, {}, "SG", DAY)
