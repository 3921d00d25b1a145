"""Tests for reading and deleting individual runs of a history table, before and after compaction."""

from pathlib import Path

import pytest

from tallydock import plans
from tallydock.columns import RUN_ID, SITE_DATE_RUN
from tallydock.lake.compaction import read_with_original_run_ids, compact_runs
from tallydock.lake.lineage import read_latest_runs, delete_runs
from tallydock.lake.runs import FILE_LOAD_STAGES, RunLog
from tallydock.lake.store import Lake
from tallydock.plans.ledger import LEDGER
from tallydock.plans.maintenance import withdraw_failed_runs
from tallydock.sources.landing import Selection
from tallydock.sources.tables import read_table
from tests.helpers import DAY, assert_same_rows, frame, collect_rows

KEY_SCHEMA = "site_id string, biz_dt date, proc_instance_id string"


def runs(spark, labels):
    """Build a DataFrame of run keys from space-separated labels, e.g. ``SG1`` for run 1 of site SG."""
    return frame(
        spark, KEY_SCHEMA, [(label[:2], DAY, label[2:]) for label in labels.split()]
    )


def store(lake, labels, empty=""):
    table = lake.table("history")
    batch = table.write(
        runs(lake.spark, labels).selectExpr(f"site_id || {RUN_ID} AS origin", "*"),
        SITE_DATE_RUN,
    )
    lake.publish(batch.replacing(runs(lake.spark, f"{labels} {empty}").distinct()))
    return table


def collect_origins(df):
    rows = collect_rows(df, "origin", "site_id", RUN_ID)
    assert all(origin == site + run_id for origin, site, run_id in rows)
    return " ".join(sorted(origin for origin, _, _ in rows))


def run_reference_sql(duck, job_name):
    return duck.sql(Path(*plans.__path__, "sql", f"{job_name}.sql").read_text())


def test_read_latest_runs_skips_empty_runs_and_resolves_compacted_runs(
    spark, lake, any_size
):
    table = store(lake, "SG1 SG3 SG3 MY1 MY2 TH1", empty="SG4 CN1")
    compact_runs(lake, table)
    store(lake, "SG2 MY5")
    latest_df = read_latest_runs(table)
    assert (
        latest_df.columns == table.read().columns
        and collect_origins(latest_df) == "MY5 SG3 SG3 TH1"
    )


def test_latest_run_lookup_does_not_scan_single_run_dates(spark, lake):
    table = store(lake, "CN1 CN2 MY3 SG4 SG5")
    # Corrupt these files so that any job that opens them fails.
    corrupted_files = list(Path(lake.root.path).glob("tables/**/site_id=MY/**/part-*"))
    for path in corrupted_files:
        path.write_bytes(b"made up")
    assert (
        corrupted_files
        and collect_origins(read_latest_runs(table).where("site_id != 'MY'"))
        == "CN2 SG5"
    )


def test_delete_runs_rewrites_only_affected_compacted_runs(spark, lake, any_size):
    table = store(lake, "SG1 SG2 SG2 MY1 MY2 TH1 TH2 CN1")
    compact_runs(lake, table)
    store(lake, "TH3", empty="ID1")
    unaffected_partitions = collect_rows(
        table.partitions().frame.where(f"site_id = 'TH' AND {RUN_ID} = '2.c'")
    )

    deleted_df = delete_runs(
        lake, table, runs(spark, "SG2 SG2 MY1 MY2 TH3 ID1 KR9")
    ).frame.drop("biz_dt")
    compacted_runs = [
        ("SG", "2", "2.c", 2),
        ("MY", "1", "2.c", 1),
        ("MY", "2", "2.c", 1),
    ]
    assert_same_rows(deleted_df, [*compacted_runs, ("TH", "3", "3", 1)])
    assert (
        collect_origins(read_with_original_run_ids(table)) == "CN1 SG1 TH1 TH2"
        and collect_origins(read_latest_runs(table)) == "CN1 SG1 TH2"
    )
    remaining_partitions = collect_rows(table.partitions().frame)
    assert (
        len(remaining_partitions) == 3
        and unaffected_partitions[0] in remaining_partitions
    )


def test_delete_runs_is_atomic_and_idempotent(spark, lake, monkeypatch):
    table = store(lake, "SG1 SG2 MY1")
    all_runs_df = runs(spark, "SG1 SG2 MY1")
    compact_runs(lake, table)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lake, "publish", lambda *_: 1 / 0)
        delete_runs(lake, table, all_runs_df)
    assert collect_origins(read_with_original_run_ids(table)) == "MY1 SG1 SG2"
    assert [delete_runs(lake, table, all_runs_df).rows for _ in range(2)] == [3, 0]
    assert table.partitions().frame.isEmpty() and read_latest_runs(table).isEmpty()


def test_deletes_only_failed_runs_of_selected_feed_and_site(spark, lake):
    table = store(lake, "SG1 SG2 SG3 SG4 SG5 SG6 MY7")
    logged_runs = [
        ("pay", "SG", "1", "S"),
        ("pay", "SG", "2", "I"),
        ("other", "SG", "3", "F"),
    ]
    logged_runs += [("pay", "SG", "6", "F"), ("pay", "MY", "7", "F")]
    entries = [
        dict(zip(("biz_dt", "feed_id", "site_id", RUN_ID, "status"), (DAY, *run)))
        for run in logged_runs
    ]
    with pytest.raises(ZeroDivisionError), RunLog(lake).attempt(
        FILE_LOAD_STAGES
    ) as attempt:
        attempt.record(runs(spark, "SG5").selectExpr("*", "'pay' AS feed_id"))
        raise ZeroDivisionError
    tables = {"run_log": frame(spark, "run_log", entries)}
    result_df = withdraw_failed_runs(
        spark, tables, Selection("pay", "SG"), lake, "history"
    )
    assert_same_rows(result_df, [("SG", DAY, 1, 1, 5, "5")])
    assert collect_origins(table.read()) == "MY7 SG1 SG2 SG3 SG4 SG5"


def test_compacted_ledger_matches_reference_sql_on_original(spark, lake, sample, duck):
    table = lake.store(LEDGER, read_table(spark, sample, LEDGER), SITE_DATE_RUN)
    assert compact_runs(lake, table).rows
    expected_latest = run_reference_sql(duck, "latest_run_view")
    assert_same_rows(
        read_latest_runs(table).select(*expected_latest.columns),
        expected_latest.fetchall(),
    )
    expected = run_reference_sql(duck, "withdraw_failed_runs").fetchall()
    assert expected
    assert_same_rows(withdraw_failed_runs(spark, sample, lake=lake), expected)
