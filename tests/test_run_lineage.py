"""Tests that compaction is verifiable and does not affect jobs that read a history table."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallydock import plans
from tallydock.columns import SITE_DATE_RUN
from tallydock.lake.compaction import run_lineage
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake, Table, WriteMismatch
from tallydock.plans.ledger import LEDGER
from tallydock.plans.maintenance import compact_with_lineage
from tallydock.sources.landing import Selection
from tallydock.sources.tables import read_table
from tests.helpers import DAY, assert_same_rows, frame, run_job

DOWNSTREAM_JOBS = (
    "latest_run_view",
    "partition_control_totals",
    "audit_lake_against_log",
    "publish_masked_views",
    "publish_sensitive_views",
    "fallback_business_date",
)
CORRUPTIONS = {
    "lost": lambda df: df.where("_loaded_by != '2'"),
    "doubled": lambda df: df.union(df.where("_loaded_by = '3'")),
    "shifted": lambda df: df.withColumns({"a": F.col("b"), "b": F.col("a")}),
}


@pytest.fixture(scope="module")
def compacted(spark, sample):
    lake = Lake(spark)
    lake.store(LEDGER, read_table(spark, sample, LEDGER), SITE_DATE_RUN)
    assert (
        not compact_with_lineage(spark, sample, lake=lake)
        .where("stored_as != proc_instance_id")
        .isEmpty()
    )
    return in_force(sample, lake)


def store(lake, *site_runs):
    rows = [("same", None, site, DAY, run_id) for site, run_id in site_runs]
    schema = "a string, b string, site_id string, biz_dt date, proc_instance_id string"
    return lake.store("history", frame(lake.spark, schema, rows), SITE_DATE_RUN)


@pytest.mark.parametrize("name", DOWNSTREAM_JOBS)
def test_job_on_compacted_ledger_matches_reference_sql_on_original(
    spark, compacted, duck, name
):
    expected = duck.sql(Path(*plans.__path__, "sql", f"{name}.sql").read_text())
    assert_same_rows(run_job(name, spark, compacted), expected.fetchall())


def test_lineage_is_preserved_across_filtered_and_repeated_compactions(spark, lake):
    def compact(**filters):
        return compact_with_lineage(
            spark, {}, Selection(**filters), lake, "history"
        ).drop("biz_dt")

    table = store(lake, ("SG", "2"), ("SG", "2"), ("SG", "3"), ("MY", "4"), ("MY", "5"))
    assert_same_rows(
        compact(site_id="SG"),
        [("SG", "2", "3.c", 2, False), ("SG", "3", "3.c", 1, True)],
    )
    assert table.partitions().frame.count() == 3
    store(lake, ("SG", "1"))
    recompacted = [
        ("SG", "1", "3.c.c", 1, False),
        ("SG", "2", "3.c.c", 2, False),
        ("SG", "3", "3.c.c", 1, True),
    ]
    assert_same_rows(
        compact(),
        [*recompacted, ("MY", "4", "5.c", 1, False), ("MY", "5", "5.c", 1, True)],
    )
    assert compact(site_id="TH").isEmpty()


@pytest.mark.parametrize("spoiled", CORRUPTIONS)
def test_corrupted_compaction_output_is_not_published(
    spark, lake, monkeypatch, spoiled
):
    table = store(lake, ("SG", "2"), ("SG", "3"))
    original_write = Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda self, df, keys: original_write(self, CORRUPTIONS[spoiled](df), keys),
    )
    with pytest.raises(WriteMismatch, match="its merged copy"):
        compact_with_lineage(spark, {}, lake=lake, table="history")
    assert_same_rows(
        run_lineage(table).select("stored_as", "row_count"), [("2", 1), ("3", 1)]
    )
