"""Tests that streaming results are unaffected by micro-batch boundaries, arrival order and restarts."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallydock.lake.store import Lake
from tallydock.operators.replacements import STANDARD_REPLACEMENTS, Replacement
from tallydock.streaming import jobs
from tests.helpers import DAY, LandedFile, make_arrow_table, assert_same_rows


class Inbox:
    """A directory of streaming source tables that tests append Parquet files to."""

    def __init__(self, folder):
        self.path = str(folder)

    def add(self, table_name, rows):
        folder = Path(self.path, f"{table_name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            folder / f"part-{len(list(folder.iterdir()))}.parquet",
        )

    def define(self, feed, fields):
        self.add("feeds", [{"tbl_nm": feed["feed_id"], **feed}])
        defaults = {
            "feed_id": feed["feed_id"],
            "rcrd_typ": "FI",
            "data_type": "A",
            "fld_len": 9,
        }
        self.add(
            "feed_fields",
            [
                {**defaults, "field_id": n, "fld_num": n, **field}
                for n, field in enumerate(fields)
            ],
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(tmp_path / "in")


def crash_after_publishing(job):
    """Run a job and make it fail after its first micro-batch is published but before Spark commits it."""
    original_publish = Lake.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(Lake, "publish", publish_then_fail)
        job()


def test_lines_are_cleaned_exactly_once(spark, inbox, lake):
    def run_stream():
        rules = [*STANDARD_REPLACEMENTS, Replacement(" ", "_", site_id="MY")]
        return jobs.stream_new_files(spark, inbox.path, lake, rules).select(
            "file_id", "cleaned", "replaced"
        )

    inbox.add(
        "landed_files",
        [
            LandedFile(1, "f", []).row(),
            LandedFile(2, "f", [], "MY").row(),
            LandedFile(3, "f", [], folder="control").row(),
        ],
    )
    inbox.add("landed_lines", [(1, 1, "a\x00\rb"), (3, 1, "control")])
    crash_after_publishing(run_stream)
    inbox.add("landed_lines", [(1, 2, ""), (2, 1, "c\xa0")])
    assert_same_rows(run_stream(), [(1, "a  b", 2), (1, "", 0), (2, "c_", 2)])


def test_late_arriving_older_file_does_not_overwrite_newer_data(spark, inbox, lake):
    def run_stream():
        return jobs.stream_feed_loads(spark, inbox.path, lake)

    control_fields = [
        ("HR", "Record Type"),
        ("FR", "Record Type"),
        ("FR", "Record count"),
    ]
    inbox.define(
        {"feed_id": "f", "layout": "DEL", "ctrl_info": "HT", "load_type": "APD"},
        [
            {"fld_nm": "code"},
            *(
                {"rcrd_typ": record_type, "fld_nm": name}
                for record_type, name in control_fields
            ),
        ],
    )
    older = LandedFile(1, "f", ["H", "old", "T|1"])
    newer = LandedFile(2, "f", ["H", "new", "new", "T|2"])
    inbox.add("landed_lines", older.lines() + newer.lines())
    inbox.add("landed_files", [newer.row()])
    crash_after_publishing(run_stream)
    inbox.add("landed_files", [older.row()])
    assert_same_rows(run_stream(), [("f", "SG", DAY, 2, 2, "ok", 2)])
    assert_same_rows(lake.table("f").read().select("code"), [("new",), ("new",)])


def test_late_log_lines_are_aggregated_into_their_hourly_bucket(spark, inbox, lake):
    fields = [
        {"fld_nm": "http_status", "regex": r"^(\d{3})"},
        {"fld_nm": "bytes_sent", "regex": r"(\d+) (\d+)"},
    ]
    inbox.define({"feed_id": "web_access", "layout": "REGX"}, fields)
    on_time = datetime(2024, 2, 29, 8)
    late = datetime(2025, 1, 1)
    inbox.add(
        "web_log_lines",
        [
            ("2024-02-29-07", "SG", "a", 1, "200 10", on_time),
            ("2024-02-30-07", "SG", "a", 1, "", on_time),
        ],
    )
    inbox.add(
        "web_log_lines",
        [
            ("2024-02-29-07", "SG", "b", n, line, late)
            for n, line in enumerate(["503 5", "#"])
        ],
    )
    buckets_df = jobs.stream_web_log_buckets(spark, inbox.path, lake, files_per_batch=1)
    assert_same_rows(buckets_df, [("SG", date(2024, 2, 29), "07", 3, 1, 1, 15, late)])


def test_late_arriving_stage_does_not_overwrite_higher_stage(spark, inbox, lake):
    def run_stream():
        progress_df = jobs.stream_run_progress(spark, inbox.path, lake)
        return progress_df.select(
            "proc_instance_id", "feed_id", "stage_id", "stage_status", "stages_done"
        )

    def make_stage_rows(*entries):
        return [
            dict(zip(("proc_instance_id", "stage_id", "status"), entry))
            for entry in entries
        ]

    inbox.add("run_log", [{"proc_instance_id": "202401.1", "feed_id": "f"}])
    inbox.add(
        "stage_log",
        make_stage_rows(
            ("202401.1", 213, "F"),
            ("202401.1", 212, "S"),
            ("202401.2", 211, "I"),
            ("", 711, "S"),
        ),
    )
    crash_after_publishing(run_stream)
    inbox.add("stage_log", make_stage_rows(("202401.1", 211, "S")))
    assert_same_rows(
        run_stream(),
        [
            ("202401.1", "f", 213, "F", 2),
            ("202401.2", None, 211, "I", 0),
            ("", None, 711, "S", 1),
        ],
    )
