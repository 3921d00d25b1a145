"""Tests for publishing, journals, storage formats and extracts."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallydock.lake import formats, sequence_writer, store
from tallydock.lake.extracts import Extracts
from tallydock.lake.formats import Storage, with_comments
from tallydock.lake.runs import FILE_LOAD_STAGES, RunLog
from tallydock.plans.maintenance import STORAGES
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import create_scratch_folder, scratch_scope
from tallydock.sources.jdbc import Database
from tests.helpers import DAY, assert_same_rows, frame, get_query_plan, collect_rows

POSTINGS_SCHEMA = (
    "note string, amount decimal(18,8), at timestamp_ntz, site_id string, biz_dt date"
)


def count_input_files(df):
    return Counter(
        path.split("/batch_id=")[0].rsplit("/", 1)[1] for path in df.inputFiles()
    )


def test_only_published_partitions_are_visible(spark, lake):
    def make_df(*rows):
        return frame(spark, "run string, n int", rows)

    table = lake.table("t")
    first_batch = table.write(make_df(("007.10", 1), ("a/b", 2), ("c", 3)), ["run"])
    assert table.read().isEmpty()
    lake.publish(first_batch.replacing())
    assert_same_rows(table.read(), [("007.10", 1), ("a/b", 2), ("c", 3)])

    second_batch = table.write(make_df(("c", 4)), ["run"])
    lake.publish(
        second_batch.replacing(), table.dropping(make_df(("a/b", 0), ("c", 0)))
    )
    assert_same_rows(table.read(), [("007.10", 1), ("c", 4)])
    assert "dynamicpruning" in get_query_plan(table.read())
    retired_paths = [path for (path,) in collect_rows(table.retired_files())]
    assert len(retired_paths) == 2 and all(
        first_batch.batch_id in path and "007" not in path for path in retired_paths
    )


def test_read_lists_only_live_batches_and_recent_publications(spark, lake, monkeypatch):
    monkeypatch.setattr(store, "SNAPSHOT_INTERVAL", 3)
    for index, key in enumerate("abbbbbb"):
        table = lake.store("t", frame(spark, "k string, n int", [(key, index)]), ["k"])
    assert_same_rows(table.read(), [("a", 0), ("b", 6)])
    assert count_input_files(table.read()) == {
        "t": 2,
        "publications.snapshots": 1,
        "publications": 1,
    }
    assert table.history().count() == 7


def test_drop_in_snapshot_overrides_earlier_publication_committed_late(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(store, "SNAPSHOT_INTERVAL", 3)
    df_by_key = {key: frame(spark, "k string, n int", [(key, 1)]) for key in "abc"}
    table = lake.store("t", df_by_key["a"], ["k"])
    late_batch = table.write(df_by_key["a"].union(df_by_key["b"]), ["k"])
    deferred_commits = []
    with monkeypatch.context() as patch:
        patch.setattr(store, "_with_receipt", deferred_commits.append)
        lake.publish(late_batch.replacing())
    lake.store("t", df_by_key["c"], ["k"])
    lake.publish(table.dropping(df_by_key["a"]))
    for _ in range(3):
        lake.publish(table.dropping(df_by_key["c"]))
    store._with_receipt(*deferred_commits)
    assert "publications.snapshots" in count_input_files(table.read())
    assert_same_rows(table.read(), [("b", 1)])


def test_failed_publication_after_snapshot_leaves_table_unchanged(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(store, "SNAPSHOT_INTERVAL", 1)
    table = lake.store("t", frame(spark, "k string, n int", [("a", 1)]), ["k"])
    with pytest.raises(Exception, match="made up"):
        lake.publish(
            table.dropping(
                spark.range(2).selectExpr(
                    "if(id = 0, 'a', raise_error('made up')) AS k"
                )
            )
        )
    assert_same_rows(table.read(), [("a", 1)])


def test_run_log_snapshot_preserves_stages_from_earlier_attempts(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(store, "SNAPSHOT_INTERVAL", 2)
    run_log = RunLog(lake)
    schema = "proc_instance_id string, outcome string, first_stage int, last_stage int"
    resumed_run_entries = [
        ("a", None, 211, 211),
        ("a", "stopped", 211, 213),
        ("a", "ok", 213, 214),
    ]
    for entry in [
        *resumed_run_entries,
        ("b", None, 211, 211),
        ("b", "shape", 211, 211),
    ]:
        with run_log.attempt(FILE_LOAD_STAGES) as attempt:
            attempt.record(frame(spark, schema, [entry]))
    assert count_input_files(run_log.runs()) == {"runs.snapshots": 1, "runs": 1}
    assert_same_rows(
        run_log.runs().select("proc_instance_id", "outcome"),
        [("a", "ok"), ("b", "shape")],
    )
    expected_stages = [
        *(("a", stage, "S") for stage in FILE_LOAD_STAGES),
        ("b", 211, "F"),
    ]
    assert_same_rows(
        run_log.stages().select("proc_instance_id", "stage_id", "status"),
        expected_stages,
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        (scoped_folder,) = run_concurrently(
            spark, [lambda: create_scratch_folder(spark)]
        )
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_write_rejects_schema_mismatch(spark, lake):
    lake.table("t").write(frame(spark, "k string, n int", [("a", 1)]), ["k"])
    with pytest.raises(ValueError, match="other columns"):
        lake.table("t").write(frame(spark, "k string, n string", [("a", "1")]), ["k"])


@pytest.mark.parametrize("name", ["../elsewhere", "", "a/b", "*"])
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError):
        lake.table(name)


def test_failed_journal_append_preserves_previous_snapshot(spark, lake):
    journal = lake.journal("j")
    journal.append(spark.range(2))
    with pytest.raises(Exception, match="made up"):
        journal.append(
            spark.range(0, 8, numPartitions=2).selectExpr(
                "if(id < 7, id, raise_error('made up')) AS id"
            )
        )
    assert_same_rows(journal.latest().rows, [(0,), (1,)])
    assert journal.stored().count() == 2


@pytest.mark.parametrize("storage", STORAGES, ids=lambda storage: storage.name)
def test_storage_format_round_trips_all_values(spark, tmp_path, monkeypatch, storage):
    monkeypatch.setattr(formats, "SEQUENCE_FILE_ROWS", 3)
    notes = [
        None,
        "",
        " a ",
        'b"\\\t|,',
        "c\r\nd\re\n",
        "\\N",
        "\x00\x1a\U0001f600\uffff",
    ]
    rows = [
        (
            note,
            Decimal("-0.00000001"),
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            "SG",
            DAY,
        )
        for note in notes
    ]
    rows.append(("x", None, None, "007", date(2024, 1, 1)))
    postings_df = with_comments(
        frame(spark, POSTINGS_SCHEMA, rows), {"note": "What it was for"}
    )
    stored_df = storage.write(
        postings_df, str(tmp_path / "copy"), f"copy_{storage.name}"
    )
    assert_same_rows(stored_df, rows)
    assert stored_df.schema["note"].metadata["comment"] == "What it was for"
    assert list(
        (tmp_path / "copy" / "site_id=007" / "biz_dt=2024-01-01").glob("part-*")
    )
    if storage.file_format != "sequence":
        details = dict(
            collect_rows(
                spark.sql(f"DESCRIBE EXTENDED copy_{storage.name}"),
                "col_name",
                "data_type",
            )
        )
        assert "8 rows" in details["Statistics"]


@pytest.mark.parametrize("codec", formats.CODECS["sequence"])
def test_committed_sequence_files_are_readable_by_hadoop(spark, tmp_path, codec):
    columns = (
        "repeat(md5(string(id)), int(id)) AS text",
        "if(id < 5, 'a/b c', 'SG') AS site_id",
        "DATE '2024-01-01'",
    )
    df = spark.range(400).selectExpr(*columns).toDF("text", "site_id", "biz_dt")
    assert_same_rows(
        Storage("sequence", codec).write(df, str(tmp_path / "copy"), "unused"),
        collect_rows(df),
    )
    file_stats = pq.read_table(tmp_path / "copy" / "_statistics").to_pylist()
    paths = {
        tmp_path / "copy" / file["partition"] / file["file_name"] for file in file_stats
    }
    assert (
        paths == set(tmp_path.glob("copy/site_id=*/*/*"))
        and sum(file["row_count"] for file in file_stats) == 400
    )
    for path in paths:
        assert list(sequence_writer.commit_file(str(path.parent), f"_{path.name}")) == [
            (path.name,)
        ]


@pytest.mark.parametrize(
    "pair", [("parquet", "bzip2"), ("orc", "gzip"), ("avro", "snappy")]
)
def test_rejects_unsupported_codec(pair):
    with pytest.raises(ValueError):
        Storage(*pair)


def test_new_extract_archives_previous_extract(spark, lake):
    def read_lines(folder):
        return sorted(
            line
            for path in Path(folder).glob("part-*")
            for line in path.read_text().splitlines()
        )

    rows = [
        ('say "hi"', Decimal("0.00000001"), datetime(2024, 3, 10, 2, 30), "SG", DAY),
        ("", None, None, "SG", DAY),
    ]
    postings_df = frame(spark, POSTINGS_SCHEMA, rows)
    extracts = Extracts(lake, "postings")
    extracts.write(postings_df, ["note", "amount", "at"], "amount")
    extracts.write(
        postings_df.where(F.lit(False)), ["note"], None, expected=postings_df
    )

    contents = {
        archived: (read_lines(data), read_lines(control))
        for _, _, data, control, archived in collect_rows(extracts.listing())
    }
    assert contents == {
        True: (
            ['""||', '"say ""hi"""|0.00000001|2024-03-10 02:30:00'],
            ["20240310|SG|2|0.00000001"],
        ),
        False: ([], ["20240310|SG|0"]),
    }


def test_control_records_are_retained_per_site_and_date(spark, lake):
    extracts = Extracts(lake, "postings")
    for day in (date(2023, 10, 20), date(2023, 10, 29)):
        extracts.write(
            frame(spark, POSTINGS_SCHEMA, [("a", None, None, "SG", day)]),
            ["note"],
            None,
        )
    assert_same_rows(
        extracts.controls.read().select("value"),
        [("20231020|SG|1",), ("20231029|SG|1",)],
    )
    assert extracts.controls.retired_files().isEmpty()


def test_jdbc_replace_truncates_table_and_writes_in_parallel():
    mock_df = MagicMock()
    Database("jdbc:example://warehouse", {"user": "loader"}, sessions=4).replace(
        "ledger", mock_df
    )
    mock_df.repartition.assert_called_once_with(4)
    url, table, mode, options = (
        mock_df.repartition.return_value.write.jdbc.call_args.args
    )
    assert (url, table, mode) == ("jdbc:example://warehouse", "ledger", "overwrite")
    assert options["truncate"] == "true" and options["user"] == "loader"
