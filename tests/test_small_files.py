"""Tables with a folder per run are written cheaply, and read like any other. All rows are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from tallydock.lake.small_files import write_task_files
from tallydock.loading.loader import load
from tallydock.loading.options import LoadOptions
from tallydock.sources.bundles import BundleReader
from tests.helpers import DAY, assert_same_rows, frame
from tests.test_many_deliveries import make_bundle_landing
from tests.test_sql_names import SPECIAL_CHAR_SITE

KEYS = ["site_id", "biz_dt"]
SCHEMA = "site_id string, biz_dt date, cents decimal(5,2), fine decimal(38,12), at timestamp_ntz, note string"


def list_batch_folders(batch):
    return {
        path.parent.relative_to(batch.folder.path)
        for path in Path(batch.folder.path).rglob("part-*")
    }


def test_bundle_writes_one_folder_and_one_file_per_child(spark, lake, tmp_path):
    load(
        make_bundle_landing(spark, tmp_path / "in", 3),
        BundleReader(),
        lake,
        LoadOptions(run_folders=True),
    )
    run_dirs = Path(lake.root.path, "tables", "hits").glob(
        "batch_id=*/site_id=SG/biz_dt=*/proc_instance_id=*"
    )
    assert [len(list(run_dir.iterdir())) for run_dir in run_dirs] == [1, 1, 1]
    assert_same_rows(lake.table("hits").read().select("page"), [("a",), ("b",)] * 3)


def test_partition_folders_and_values_match_standard_write(spark, lake):
    values = [
        (Decimal("-999.99"), Decimal("1e-12"), datetime(1, 1, 1), "é"),
        (None, None, None, None),
    ]
    values += [(Decimal(0), Decimal(10**25), datetime(2024, 3, 10, 2, 30, 0, 7), "")]
    partitions = [
        (site, day)
        for site in ("SG", SPECIAL_CHAR_SITE, None)
        for day in (DAY, date(1500, 1, 1), None)
    ]
    rows = [
        (*partition, *row_values) for row_values in values for partition in partitions
    ]
    standard_batch = lake.table("ordinary").write(frame(spark, SCHEMA, rows), KEYS)
    small_files_batch = lake.table("small").write(
        frame(spark, SCHEMA, rows).repartition(3),
        KEYS,
        clustered=True,
        small_files=True,
    )
    assert list_batch_folders(small_files_batch) == list_batch_folders(
        standard_batch
    ) and small_files_batch.rows_to_date == len(rows)
    assert_same_rows(
        small_files_batch.rows.select(*small_files_batch.schema.names), rows
    )
    assert (
        lake.table("small")
        .write(frame(spark, SCHEMA, []), KEYS, small_files=True)
        .rows.isEmpty()
    )


def test_failed_or_repeated_task_does_not_duplicate_rows(spark, tmp_path):
    batches = [
        pa.record_batch({"run": ["a", "b"], "n": [1, 2]}),
        pa.record_batch({"run": ["b", "c"], "n": [3, 4]}),
    ]

    def fail_after_first_batch():
        yield batches[0]
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        write_task_files(fail_after_first_batch(), str(tmp_path), ["run"], 0)
    assert [write_task_files(batches, str(tmp_path), ["run"], 0) for _ in range(2)] == [
        4,
        4,
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [(1, "a"), (2, "b"), (3, "b"), (4, "c")]
    )
