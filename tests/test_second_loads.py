"""Tests that incremental loads produce the same typed table as a single load."""

from dataclasses import replace

import pytest

from tallydock.catalog import Feed, Field
from tallydock.lake import feed_tables
from tallydock.lake.compaction import compact_runs
from tallydock.loading.loader import load
from tallydock.loading.options import LoadOptions
from tallydock.sources.flat_files import FlatFileReader, SkipMalformedReader
from tallydock.sources.zipped_logs import ZippedLogReader
from tests.helpers import LandedFile, assert_same_rows, make_landing, make_zip
from tests.test_loader import (
    BALANCES_FEED,
    HISTORY_FEED,
    FailOnPrepareReader,
    read_accounts,
    make_balances_file,
)


def make_segment_file(file_id, body, trailer):
    return replace(make_balances_file(file_id, body, trailer), name=f"day_0{file_id}")


@pytest.mark.parametrize("seen_first", [0, 1])
def test_late_segment_replaces_run_of_earlier_segments(spark, lake, seen_first):
    feed = replace(HISTORY_FEED, segmented=True)
    files = [
        make_segment_file(1, ["1|1", "x|1"], "T|2|2"),
        make_segment_file(2, ["2|1"], "T|1|1"),
    ]
    load(make_landing(spark, [feed], [files[seen_first]]), FlatFileReader(), lake)
    load(make_landing(spark, [feed], files), FlatFileReader(), lake)
    assert read_accounts(lake) == [("SG", 1), ("SG", 2)]
    assert lake.table(feed_tables.STAGING).read().count() == 3
    assert lake.table(feed_tables.REJECTS).read().count() == 1


def test_invalid_late_segment_rolls_back_full_load(spark, lake):
    feed = replace(BALANCES_FEED, segmented=True)
    files = [
        make_segment_file(1, ["1|1"], "T|1|1"),
        make_segment_file(2, ["2|1"], "no trailer"),
    ]
    for file_count, expected in ((1, [("SG", 1)]), (2, [])):
        load(make_landing(spark, [feed], files[:file_count]), FlatFileReader(), lake)
        assert read_accounts(lake) == expected


@pytest.mark.parametrize("calls", [([0, 1], [0, 1, 2]), ([1], [1, 2], [0, 1, 2])])
def test_invalid_late_segment_falls_back_to_previous_full_load(spark, lake, calls):
    feed = replace(BALANCES_FEED, segmented=True)
    files = [
        make_balances_file(0, ["7|1"], "T|1|1"),
        make_segment_file(1, ["1|1"], "T|1|1"),
        make_segment_file(2, ["2|1"], "no trailer"),
    ]
    for file_indices in calls:
        load(
            make_landing(spark, [feed], [files[index] for index in file_indices]),
            FlatFileReader(),
            lake,
        )
    load(make_landing(spark, [feed], files), FailOnPrepareReader(), lake)
    assert read_accounts(lake) == [("SG", 7)]


def test_data_zip_permanently_supersedes_archived_zip(spark, lake):
    feed = Feed("log", "log", "REGX", (Field("all", regex=".+"),))
    archived = LandedFile(1, "log", make_zip({"a": "start old"}), folder="archive")
    for files in (
        [archived],
        [archived, LandedFile(2, "log", make_zip({"a": "start new"}))],
        [replace(archived, file_id=3)],
    ):
        load(make_landing(spark, [feed], files), ZippedLogReader("^start"), lake)
    assert_same_rows(lake.table("log").read().select("all"), [("start new",)])


def test_skip_malformed_retry_after_regular_load_does_not_join_lines(spark, lake):
    landing = make_landing(
        spark,
        [HISTORY_FEED],
        [make_balances_file(1, ["1|1", "", "2|1", "3", "|1"], "T|9|9")],
    )
    load(landing, FlatFileReader(), lake)
    runs_df = load(landing, SkipMalformedReader(), lake, LoadOptions(retry=True)).runs
    assert_same_rows(
        runs_df.select("outcome", "dumped_lines", "loaded_rows"), [("ok", 2, 3)]
    )
    assert_same_rows(
        lake.table("balances").read().select("line_no", "account"),
        [(2, 1), (4, 2), (6, None)],
    )


def test_forced_reload_replaces_its_rows_in_compacted_run(spark, lake):
    files = [
        make_balances_file(1, ["1|1", "1|1"], "T|2|2"),
        make_balances_file(2, ["2|1"], "T|1|1"),
    ]
    load(make_landing(spark, [HISTORY_FEED], files), FlatFileReader(), lake)
    for reload_files in (files[:1], files):
        compact_runs(lake, lake.table("balances"))
        load(
            make_landing(spark, [HISTORY_FEED], reload_files),
            FlatFileReader(),
            lake,
            LoadOptions(force=True),
        )
        assert read_accounts(lake) == [("SG", 1), ("SG", 1), ("SG", 2)]


def test_incompatible_schema_change_stops_only_new_loads(spark, lake):
    files = [
        make_balances_file(1, ["1|1"], "T|1|1"),
        make_balances_file(2, ["2|1"], "T|1|1"),
    ]
    widened_fields = (Field("account", "N", 5), HISTORY_FEED.fields[1])
    load(make_landing(spark, [HISTORY_FEED], files[:1]), FlatFileReader(), lake)
    runs_df = load(
        make_landing(spark, [replace(HISTORY_FEED, fields=widened_fields)], files),
        FlatFileReader(),
        lake,
    ).runs
    assert_same_rows(runs_df.select("file_id", "outcome"), [(1, "ok"), (2, "stopped")])
