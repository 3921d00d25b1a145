"""Tests for exports and warehouse publishing on a lake with run partition compaction."""

from datetime import timedelta

import pytest

from tallydock.lake.compaction import read_with_original_run_ids
from tallydock.lake.deliveries import RunNotFound
from tallydock.lake.extracts import Extracts
from tallydock.lake.runs import RunLog
from tallydock.lake.store import Table
from tallydock.plans.deliveries import (
    export_deliveries,
    publish_deliveries,
    trace_deliveries,
)
from tallydock.plans.exports import landing_to_masked_export
from tallydock.plans.flat_loads import ingest_delimited_feeds
from tallydock.plans.maintenance import compact_run_partitions
from tallydock.plans.warehouse import publish_warehouse_snapshot
from tallydock.sources.landing import Selection
from tests.helpers import DAY, assert_same_rows, make_payment_tables, collect_rows

NEXT_DAY = DAY + timedelta(1)
THIRD_DAY = DAY + timedelta(2)
FILES = {
    1: ("SG", DAY, [10]),
    3: ("SG", NEXT_DAY, [30, 31]),
    4: ("SG", NEXT_DAY, [40, 40]),
}


def test_repeated_compaction_preserves_export_and_warehouse_output(spark, lake):
    def export_and_publish(tables):
        exported_rows = collect_rows(
            landing_to_masked_export(spark, tables, Selection("pay"), lake),
            "biz_dt",
            "amount",
        )
        snapshot_df = publish_warehouse_snapshot(
            spark, tables, Selection("pay", "SG", NEXT_DAY), lake
        )
        control_rows = collect_rows(Extracts(lake, "pay_gd").controls.read(), "value")
        return (
            sorted(exported_rows),
            sorted(control_rows),
            collect_rows(snapshot_df, "source_biz_dt", "amount", "proc_instance_id"),
        )

    tables = make_payment_tables(spark, FILES)
    baseline = export_and_publish(tables)
    assert baseline[1] == [("20240310|SG|1|10",), ("20240311|SG|2|80",)] and baseline[
        2
    ][0][:2] == (NEXT_DAY, 40)
    compact_run_partitions(spark, tables, lake, "pay")
    assert export_and_publish(tables) == baseline
    late_arrival_tables = make_payment_tables(
        spark, {**FILES, 2: ("SG", NEXT_DAY, [20])}, compact_runs=True
    )
    assert export_and_publish(late_arrival_tables) == baseline
    assert lake.table("pay").partitions().frame.count() == 2

    run_log_df = RunLog(lake).runs().where("feed_id = 'pay'")
    run_counts_df = (
        read_with_original_run_ids(lake.table("pay"))
        .groupBy("proc_instance_id", "file_id")
        .count()
    )
    assert_same_rows(
        run_counts_df,
        collect_rows(run_log_df, "proc_instance_id", "file_id", "loaded_rows"),
    )


def test_next_load_completes_interrupted_compaction(spark, lake, monkeypatch):
    tables = make_payment_tables(
        spark, {**FILES, 5: ("SG", DAY, ["x"])}, compact_runs=True
    )
    expected_amounts = [(10,), (30,), (31,), (40,), (40,)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "dropping", lambda *_: 1 / 0)
        ingest_delimited_feeds(spark, tables, lake=lake)
    assert_same_rows(lake.table("pay").read().select("amount"), expected_amounts)
    ingest_delimited_feeds(spark, tables, lake=lake)
    run_counts_df = lake.table("pay").read().groupBy("proc_instance_id").count()
    assert_same_rows(
        run_counts_df.selectExpr("endswith(proc_instance_id, '.c')", "count"),
        [(False, 1), (True, 4)],
    )


def test_missing_rows_fail_job_without_overwriting_output(spark, lake):
    tables = make_payment_tables(
        spark, {**FILES, 5: ("SG", THIRD_DAY, []), 6: ("MY", DAY, ["x"])}
    )
    jobs = (export_deliveries, publish_deliveries)
    for job in (ingest_delimited_feeds, *jobs):
        job(spark, tables, lake=lake)
    table = lake.table("pay")
    lake.publish(
        table.dropping(table.partitions().frame.where(f"biz_dt = '{NEXT_DAY}'"))
    )
    for job in jobs:
        with pytest.raises(RunNotFound, match="0 of the 2 rows"):
            job(spark, tables, lake=lake)
    assert_same_rows(
        trace_deliveries(spark, tables, lake=lake).drop("feed_id"),
        [
            ("SG", DAY, 1, 1, 1, 1, 1, 10, DAY, 1, 10),
            ("SG", NEXT_DAY, 2, 0, 0, 4, 2, 80, NEXT_DAY, 2, 80),
            ("SG", THIRD_DAY, 0, 0, 0, 5, 0, 0, NEXT_DAY, 2, 80),
            ("MY", DAY, 0, 0, 0, None, 0, 0, None, 0, 0),
        ],
    )
